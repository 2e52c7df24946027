"""Column functions: each takes and returns ``pyspark.sql.Column`` and runs inside Spark's codegen."""

from viewtally.functions.requests import (
    AUTO_LOGIN_PREFIX,
    DEVICE_FAMILIES,
    INTERNAL_PREFIXES,
    PROJECT_SHORT_NAMES,
    article_path,
    dir_hour,
    hour_bucket,
    host_language_project,
    is_external,
    is_internal_address,
    percent_decoded,
    project_short_name,
    site_extract,
    user_agent_extract,
    valid_dt,
)
from viewtally.functions.revisions import patch_text, revision_lines

__all__ = [
    "AUTO_LOGIN_PREFIX",
    "DEVICE_FAMILIES",
    "INTERNAL_PREFIXES",
    "PROJECT_SHORT_NAMES",
    "article_path",
    "dir_hour",
    "hour_bucket",
    "host_language_project",
    "is_external",
    "is_internal_address",
    "patch_text",
    "percent_decoded",
    "project_short_name",
    "revision_lines",
    "site_extract",
    "user_agent_extract",
    "valid_dt",
]
