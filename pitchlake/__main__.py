from pitchlake.cli import main

main()
