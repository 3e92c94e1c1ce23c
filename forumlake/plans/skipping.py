"""File skipping: read text columns only from the files that contain a matching row.

Min/max statistics skip nothing if the keys are scattered or the table is sorted by another column,
so a scan decodes every text value to return a few. The key column is a small fraction of such a
table, so it is scanned first, and the full-row scan reads only the files that contained a match.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

# With fewer files than this per key, or in total, too few could be skipped to justify pruning.
FILES_PER_KEY = 2
MIN_FILES = 32

# Spark applies filters on this during file listing. A hash collision only reads one extra file.
_FILE_HASH_EXPR = "xxhash64(_metadata.file_path)"


def prune_to_matching_files(
    df: DataFrame, matches: DataFrame, num_keys: int
) -> DataFrame:
    """Restrict ``df`` to the files containing ``matches``, its rows selected by ``num_keys`` keys.

    Returns ``df`` unchanged if it has no string columns or is not a single file scan. At most one
    hash per file is collected to the driver, which is smaller than Spark's own file listing.
    """
    has_text = any(dtype == "string" for _, dtype in df.dtypes)
    if not has_text or len(df._jdf.inputFiles()) < max(
        MIN_FILES, FILES_PER_KEY * num_keys
    ):
        return df
    try:
        matches.metadataColumn("_metadata")
    except AnalysisException:
        return df
    file_hashes = [
        f"{file_hash}L"
        for (file_hash,) in matches.selectExpr(_FILE_HASH_EXPR).distinct().collect()
    ]
    return df.where(
        f"{_FILE_HASH_EXPR} IN ({', '.join(file_hashes)})" if file_hashes else "false"
    )
