"""Small sample feed files that form one test scenario. All data is synthetic."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pitchlake.schemas.table import Table

NOON = datetime(2024, 8, 1, 12)

SQUADS = """<Feed timestamp="2024-08-01T09:00:00">
  <SoccerDocument Type="Squads" competition_code="NL1" season_id="2024" season_name="2024/2025">
    <Team uID="t1" country="Avalon" country_iso="AV" region_name="North" official_club_name="Harbour Town FC">
      <Founded>1901</Founded><Name>Harbour Town</Name><SYMID>HAR</SYMID>
      <Player uID="p10">
        <Stat Type="first_name">Ari</Stat><Stat Type="last_name">Stone</Stat>
        <Stat Type="birth_date">1999-04-02</Stat><Stat Type="weight">74</Stat>
        <Stat Type="jersey_num">7</Stat><Stat Type="jersey_num">9</Stat>
        <Stat Type="country">Borealia</Stat><Stat Type="first_nationality">Caldera</Stat>
      </Player>
      <Player uID="p11" loan="1">
        <Stat Type="last_name">Reed</Stat><Stat Type="birth_date">0000-00-00</Stat>
        <Stat Type="weight">Unknown</Stat><Stat Type="jersey_num">Unknown</Stat>
      </Player>
    </Team>
    <Team uID="t2" country="Borealia" country_iso="BO">
      <Name>Ridge</Name><Player uID="p20"><Stat Type="last_name">Vale</Stat></Player>
    </Team>
    <Team uID="t9" Name="Semi-final winner"><Player uID="p90"/></Team>
    <Wrapper><Team uID="t1"><Player uID="p12"/><Player uID="p20"/></Team></Wrapper>
  </SoccerDocument>
</Feed>"""

RESULTS = """<Feed>
  <SoccerDocument timestamp="2024-08-10 18-05-00" competition_code="NL1" competition_id="8"
                  competition_name="North League" season_id="2024">
    <MatchData uID="g100" detail_id="1" timing_id="1">
      <MatchInfo MatchDay="1" MatchWinner="t1" Period="FullTime">
        <Date>2024-08-10 15:00:00</Date><TZ>BST</TZ>
      </MatchInfo>
      <Stat Type="Venue">Quay Park</Stat>
      <TeamData Side="Home" TeamRef="t1"/><TeamData Side="AWAY" TeamRef="t2"/>
    </MatchData>
    <MatchData uID="g101" detail_id="" timing_id="">
      <MatchInfo MatchDay="2" Period="PreMatch"><Date>2024-08-17 15:00:00</Date><TZ>BST</TZ></MatchInfo>
      <TeamData Side="Home" TeamRef="t3"/><TeamData Side="Away" TeamRef="t4"/>
    </MatchData>
    <Team uID="t1"><Name>Harbour Town</Name></Team>
    <Team uID="t2"><Name>Ridge United</Name></Team>
    <Team uID="t3"><Name>Mill Lane</Name></Team>
    <TimingTypes>
      <DetailTypes><DetailType detail_id="1" name="Full"/></DetailTypes>
      <TimingType><TimingType timing_id="1" name="Live"/></TimingType>
    </TimingTypes>
  </SoccerDocument>
</Feed>"""

EVENTS = """<Feed timestamp="2024-08-10T16:00:00">
  <Game id="100">
    <Event id="1001" type_id="1" min="0" team_id="1" player_id="10" x="50.1">
      <Q id="5001" qualifier_id="1" value="12.5"/><Q id="5002" qualifier_id="2"/>
    </Event>
    <Event id="1002" type_id="2" team_id="2" last_modified="0000-00-00T00:00:00"/>
    <Event id="1003" type_id="999" team_id="2" player_id="77"><Q id="5003" qualifier_id="1" value="3.0"/></Event>
  </Game>
  <Game id="555"><Event id="2001" type_id="1" team_id="8" player_id="10"/></Game>
</Feed>"""

EVENTS_RESENT = """<Feed timestamp="2024-08-10T17:00:00">
  <Game id="100">
    <Event id="1001" type_id="1" team_id="1" player_id="10" x="51.0">
      <Q id="5001" qualifier_id="1" value="13.0"/>
    </Event>
    <Event id="1004" type_id="2" team_id="2" player_id="20"><Q id="5003" qualifier_id="1" value="3.0"/></Event>
  </Game>
</Feed>"""

LATE_PLAYER = """<Feed timestamp="2024-08-11T09:00:00"><SoccerDocument season_id="2024">
  <Team uID="t5"><Player uID="p77"/></Team>
</SoccerDocument></Feed>"""

CODES = [
    {"code_id": 1, "code_type": "event_type", "source_id": 1, "code_label": "pass"},
    {"code_id": 2, "code_type": "event_type", "source_id": 2, "code_label": "tackle"},
    {
        "code_id": 3,
        "code_type": "qualifier_type",
        "source_id": 1,
        "code_label": "length",
    },
]


def make_event_xml(version: str, *e_uids: str) -> str:
    """Build event feed XML for the given version, with one version-specific qualifier per event."""
    events = (
        f'<Event id="{uid}" version="{version}"><Q id="{uid}{version[0]}"/></Event>'
        for uid in e_uids
    )
    return (
        f'<Feed timestamp="2024-08-10T16:00:00"><Game>{"".join(events)}</Game></Feed>'
    )


def make_delivery_rows(*files: tuple[str, str | None], start_id: int = 1) -> list[dict]:
    """Build delivery table rows from (file name, XML text) pairs given in arrival order."""
    return [
        {
            "delivery_id": delivery_id,
            "file_name": file_name,
            "arrived_at": datetime(2024, 8, 1),
            "xml_text": xml_text,
        }
        for delivery_id, (file_name, xml_text) in enumerate(files, start_id)
    ]


def landed(delivery_id: int, *rows: dict) -> list[dict]:
    """Build the landed rows for one delivery, adding default metadata and row numbers."""
    metadata = {
        "delivery_id": delivery_id,
        "file_name": "file.xml",
        "landed_at": datetime(2024, 8, 1),
    }
    return [metadata | {"row_no": row_no} | row for row_no, row in enumerate(rows, 1)]


def upload_file(path: Path, content: str | bytes, minute: int) -> None:
    """Write a file to a drop folder and set its modification time to `minute` minutes after a fixed base time."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    mtime = 1_722_500_000 + 60 * minute
    os.utime(path, (mtime, mtime))


def make_notice(notice_id: int, delivery_id: int | None, minute: int = 0) -> dict:
    sent_at = NOON + timedelta(minutes=minute)
    return {
        "notice_id": notice_id,
        "delivery_id": delivery_id,
        "sent_at": sent_at,
        "file_path": "in/events-1.xml",
    }
