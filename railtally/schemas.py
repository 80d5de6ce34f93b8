"""Keys and declared schemas for the feed and its derived tables."""

DAY = "operating_day"
STATION = "location_signature"

# An announcement is one arrival or departure of one train at one station.
MERGE_KEY = (
    "advertised_train_ident",
    "location_signature",
    "activity_type",
    "advertised_time_at_location",
)
PASSAGE_KEY = ("train_ident", "location_signature", "activity_type", "advertised_time")
TRAIN_DAY = ("train_ident", DAY)

# Sort order of a train's passages along its route; at equal times an arrival sorts first.
PASSAGE_ORDER = ("advertised_time", "activity_type", "location_signature")

# Record versions are ordered by poll, then by position within the poll.
VERSION_COLUMNS = ("load_seq", "record_seq")
PROVENANCE_COLUMNS = (*VERSION_COLUMNS, "fetched_at")

FEED_COLUMNS = (
    *MERGE_KEY,
    "estimated_time_at_location",
    "time_at_location",
    "track_at_location",
    "canceled",
    "advertised",
    "operator",
    "train_owner",
)
STATION_COLUMNS = (
    "location_signature",
    "advertised_location_name",
    "geometry__wgs84",
    "advertised",
    "deleted",
)

# Maps each announcement array column to (field read from its first element, output column).
LIST_COLUMNS = {
    "from_location": ("location_name", "from_signature"),
    "to_location": ("location_name", "to_signature"),
    "product_information": ("description", "product_name"),
    "type_of_traffic": ("description", "traffic_type"),
}

# Foreign key from the rows of a nested array to their root announcement.
ROOT_ID = "root_id"

# Overrides for the default snake_case column names; ORDER is an SQL keyword.
FEED_RENAMES = {"Order": "order_no"}

_FEED_FIELDS_DDL = """
    advertised_train_ident string, location_signature string, activity_type string,
    advertised_time_at_location timestamp, estimated_time_at_location timestamp,
    time_at_location timestamp, track_at_location string, canceled boolean, advertised boolean,
    operator string, train_owner string"""
_LOCATION_FIELDS_DDL = "location_name string, priority bigint, order_no bigint"

ANNOUNCEMENT_LOG = f"""
    load_seq bigint, record_seq bigint, fetched_at timestamp, {_FEED_FIELDS_DDL},
    from_location array<struct<{_LOCATION_FIELDS_DDL}>>, to_location array<struct<{_LOCATION_FIELDS_DDL}>>,
    product_information array<struct<description string>>,
    type_of_traffic array<struct<description string>>"""
RAW_ANNOUNCEMENTS = f"row_id string, {_FEED_FIELDS_DDL}"
RAW_CHILDREN = {
    "from_location": f"parent_id string, list_idx bigint, {_LOCATION_FIELDS_DDL}",
    "to_location": f"parent_id string, list_idx bigint, {_LOCATION_FIELDS_DDL}",
    "product_information": "parent_id string, list_idx bigint, description string",
    "type_of_traffic": "parent_id string, list_idx bigint, description string",
}
RAW_STATIONS = """
    location_signature string, advertised_location_name string, geometry__wgs84 string,
    advertised boolean, deleted boolean"""
LOAD_RUNS = """
    load_seq bigint, started_at timestamp, feeds string, from_date string, to_date string,
    days_back int"""
RESPONSES = "load_seq bigint, fetched_at timestamp, http_status int, body string"

# Source schemas, using the feed's original field names.
ANNOUNCEMENT_RECORD = """struct<
    AdvertisedTrainIdent string, LocationSignature string, ActivityType string,
    AdvertisedTimeAtLocation timestamp, EstimatedTimeAtLocation timestamp, TimeAtLocation timestamp,
    TrackAtLocation string, Canceled boolean, Advertised boolean,
    Operator string, TrainOwner string,
    FromLocation array<struct<LocationName string, Priority bigint, Order bigint>>,
    ToLocation array<struct<LocationName string, Priority bigint, Order bigint>>,
    ProductInformation array<struct<Description string>>,
    TypeOfTraffic array<struct<Description string>>>"""
STATION_RECORD = """struct<
    LocationSignature string, AdvertisedLocationName string, Geometry struct<WGS84 string>,
    Advertised boolean, Deleted boolean>"""
