"""Feed constants and job configuration for a rail line or network."""

from dataclasses import dataclass

# Activity type values used by the feed.
ARRIVAL = "Ankomst"
DEPARTURE = "Avgang"

# Special train types: freight, and the fallback for unclassified trains.
FREIGHT = "Godståg"
OTHER_TYPE = "Övrigt"

# Dashboard delay bands as (label, inclusive upper bound in minutes).
DELAY_BANDS = (("I tid / före", 0), ("1–5 min", 5), ("6–10 min", 10))
LAST_DELAY_BAND = "> 10 min"


@dataclass(frozen=True)
class Direction:
    """A direction of travel with its label, report column and destination station codes."""

    label: str
    column: str
    destinations: tuple[str, ...]


@dataclass(frozen=True)
class TypeRule:
    """Classifies a train as ``label`` if its ``attribute`` contains ``text``, ignoring case."""

    attribute: str
    text: str
    label: str


@dataclass(frozen=True)
class Config:
    """Settings for a rail line. The defaults describe the Malmö–Ystad line.

    Attributes:
        time_zone: The time zone whose calendar dates define operating days.
        stations: The station codes to load.
        county: The county whose stations are loaded.
        home_signature: The origin station for journeys through the network.
        home_name: The name of the dashboard's default station.
        on_time_minutes: The maximum delay that still counts as on time.
        run_gap_minutes: The maximum gap in advertised time between two passages of the same run.
            Needed because train numbers are reused.
        directions: The mapping from destinations to directions.
        type_rules: The rules for classifying trains by type; the first match wins.
    """

    time_zone: str = "Europe/Stockholm"
    stations: tuple[str, ...] = ("Sea", "Srp", "Lmm")
    county: int = 12
    home_signature: str = "Srp"
    home_name: str = "Skurup"
    on_time_minutes: int = 5
    run_gap_minutes: int = 180
    directions: tuple[Direction, ...] = (
        Direction("Mot Ystad/Simrishamn", "mot_ystad", ("Y", "Si")),
        Direction("Mot Malmö/Helsingborg", "mot_malmo", ("Hb", "Kg")),
    )
    type_rules: tuple[TypeRule, ...] = (
        TypeRule("product_name", "pågatåg", "Pågatåg"),
        TypeRule("product_name", "öresund", "Öresundståg"),
        TypeRule("traffic_type", "gods", FREIGHT),
        TypeRule("operator", "cargo", FREIGHT),
    )


DEFAULT = Config()
