"""The three XML feeds: their layouts, flattening into landing rows, and validation rules."""

from pitchlake.feeds.events import EVENTS
from pitchlake.feeds.feed import Feed
from pitchlake.feeds.results import RESULTS
from pitchlake.feeds.squads import SQUADS

FEEDS = (EVENTS, RESULTS, SQUADS)

__all__ = ["EVENTS", "FEEDS", "RESULTS", "SQUADS", "Feed"]
