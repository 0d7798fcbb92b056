"""Expressions for catalogue URIs and the file names derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fondsmith.functions.text import as_column


def repository_uri(repo_id: Column | str = "repo_id") -> Column:
    return F.concat(F.lit("/repositories/"), as_column(repo_id).cast("string"))


def resource_uri(resource_id: Column | str = "root_record_id") -> Column:
    return F.concat(
        repository_uri(), F.lit("/resources/"), as_column(resource_id).cast("string")
    )


def record_uri(record_id: Column | str = "id") -> Column:
    return F.concat(
        repository_uri(),
        F.lit("/archival_objects/"),
        as_column(record_id).cast("string"),
    )


def records_endpoint(repository: int) -> str:
    """Return a repository's endpoint for creating records, which is also their URI prefix."""
    return f"/repositories/{repository}/archival_objects"


def extract_repository_uri(uri: Column | str) -> Column:
    """Extract the repository prefix of a URI, or an empty string if there is none."""
    return F.regexp_extract(uri, r"\A/repositories/[0-9]+", 0)


def uri_to_file_stem(uri: Column | str) -> Column:
    """Convert a URI to a single path segment."""
    return F.translate(F.substr(uri, F.lit(2)), "/", "_")


def sheet_mode(path: Column | str = "file_path") -> Column:
    """Infer a sheet's mode from its path: 'create' (takes precedence), 'update' or null."""
    text = as_column(path)
    return F.when(text.contains("create"), "create").when(
        text.contains("update"), "update"
    )
