"""Parse and normalize the account ID lists that users enter when setting up a report."""

from pyspark.sql import DataFrame

from headroom.operators.frames import project

MAX_ACCOUNTS = 7

# Matches a whole comma-separated entry that is an account ID: 1234567890 or 123-456-7890.
_ACCOUNT_ID_PATTERN = r"(?U)(?:^|,)\s*([0-9]{10}|[0-9]{3}-[0-9]{3}-[0-9]{4})\s*(?=,|$)"


def clean_account_lists(
    df: DataFrame, column: str, limit: int = MAX_ACCOUNTS
) -> DataFrame:
    """Add `cleaned_list` and `id_count` for the comma-separated IDs in `column`.

    Whitespace around entries is ignored and invalid entries are dropped. The first `limit`
    valid IDs are kept in order, including duplicates, and formatted as 123-456-7890.
    """
    return project(
        df,
        "*",
        _ids=f"slice(regexp_extract_all({column}, r'{_ACCOUNT_ID_PATTERN}', 1), 1, {limit})",
        cleaned_list=(
            "regexp_replace(array_join(_ids, ','), '([0-9]{3})([0-9]{3})([0-9]{4})', '$1-$2-$3')"
        ),
        id_count="CAST(array_size(_ids) AS BIGINT)",
    ).drop("_ids")
