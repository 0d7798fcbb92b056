"""Edit sheet schema: the columns written by the report and read by the apply jobs."""

LINK_COLUMNS = ("repository", "resource", "archival_object_uri")

EXTENT_FIELDS = (
    "extent_number",
    "extent_type",
    "extent_portion",
    "extent_container_summary",
)
EXTENT_SLOTS = (1, 2)
EXTENT_COLUMNS = tuple(
    f"{field}_{slot}" for slot in EXTENT_SLOTS for field in EXTENT_FIELDS
)

DATE_COLUMNS = ("date_expression", "date_begin", "date_end", "date_type", "date_label")

STANDARD_FLAG = "use_standard_access_note"
RESTRICTION_TYPE = "machine_actionable_restriction_type"
RESTRICTION_BEGIN = "timebound_restriction_begin_date"
RESTRICTION_END = "timebound_restriction_end_date"
RESTRICTION_COLUMNS = (RESTRICTION_TYPE, RESTRICTION_BEGIN, RESTRICTION_END)
ACCESS_COLUMNS = ("access_restrict", *RESTRICTION_COLUMNS)

EDITABLE_COLUMNS = (
    "title",
    *EXTENT_COLUMNS,
    *DATE_COLUMNS,
    "scope_content",
    STANDARD_FLAG,
    *ACCESS_COLUMNS,
    "process_info",
    "other_find_aid",
    "arrangement",
)
TEMPLATE_COLUMNS = (*LINK_COLUMNS, *EDITABLE_COLUMNS)

# Maps each descriptive column to its note type, in the order a row's notes are written.
NOTE_TYPE_OF = {
    "scope_content": "scopecontent",
    "arrangement": "arrangement",
    "process_info": "processinfo",
    "other_find_aid": "otherfindaid",
}
SCOPE_TYPE = NOTE_TYPE_OF["scope_content"]
ACCESS_TYPE = "accessrestrict"
NOTE_TYPES = (*NOTE_TYPE_OF.values(), ACCESS_TYPE)

# The flag value that requests the standard access note, and that note's restriction type.
STANDARD_REQUESTED = "Y"
STANDARD_RESTRICTION = "RestrictedFragileSpecColl"

# Maps each drop-down column to its controlled vocabulary.
TERM_LIST_OF = {
    "extent_type_1": "extent_type",
    "extent_type_2": "extent_type",
    "extent_portion_1": "extent_portion",
    "extent_portion_2": "extent_portion",
    "date_type": "date_type",
    "date_label": "date_label",
    RESTRICTION_TYPE: "restriction_type",
}
