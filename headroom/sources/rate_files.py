"""Read raw exchange rate API responses, stored one per file::

<root>/<requested base>/<yyyymmddhhmmss>.json
"""

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.frames import project
from headroom.sources.files import Folder, escape_glob
from headroom.sources.schemas import FX_FEED
from headroom.sources.tables import create_empty_df

_RATE_FILE_GLOB = f"*/{'[0-9]' * 14}.json"


def read_rate_files(spark: SparkSession, root: str) -> DataFrame:
    """Read saved responses into the `fx_feed` schema, using the request timestamp as the ID.

    Bodies are kept as raw text because entry order determines which duplicate is kept, and a
    truncated file must yield no rates rather than a partial set.
    """
    if not Folder(spark, root).glob(_RATE_FILE_GLOB):
        return create_empty_df(spark, FX_FEED.columns)
    return project(
        spark.read.text(f"{escape_glob(root)}/{_RATE_FILE_GLOB}", wholetext=True),
        response_id="CAST(substring_index(_metadata.file_name, '.', 1) AS BIGINT)",
        fetched_at="to_timestamp_ntz(CAST(response_id AS STRING), 'yyyyMMddHHmmss')",
        requested_base="split_part(_metadata.file_path, '/', -2)",
        http_status="200",
        body="value",
    )
