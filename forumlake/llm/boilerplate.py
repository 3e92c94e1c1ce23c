"""Removal of boilerplate lines shared by many sites, such as cookie notices and licence lines.

Lines are judged by their distinct site count, not their frequency: a line that a single site
repeats on all its pages is kept. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.plans.joins import skew_join
from forumlake.plans.staging import release, stage

MIN_SITES = 5

# Sketches have 2**12 registers and a standard error of 1.6%. The margin is over fifteen times that.
_HLL_PRECISION_BITS = 12
_HLL_ERROR_MARGIN = 0.25

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    min_texts: int = 1,
) -> DataFrame:
    """Remove from each ``text`` the lines that occur on at least ``min_sites`` distinct sites.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace. Remaining
    lines keep their order and exact content. Adds ``n_lines`` and ``n_removed_lines``.

    A line must also occur in at least ``min_texts`` distinct texts. A value above 1 prevents a
    document that many sites copy verbatim from having its own lines classified as boilerplate.

    Blank lines are always kept. A null text stays null and has zero lines; an empty text has one.
    Long texts are not truncated. Rows with a null site are cleaned but do not contribute to site
    counts. All rows are returned, including duplicates and rows with a null ``doc_id``, and empty
    input gives empty output. Other columns pass through unless an added column has the same name.
    """
    # Rows with the same join key have the same lines removed. Unlike doc_id, the key is never null.
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    site_hash = F.when(F.isnotnull(site), F.xxhash64(site)).alias("site")
    # Compute the key before the explode; in the same select it would rehash the text for each line.
    keyed = docs.select(join_key, site_hash, "text")
    exploded = keyed.select(
        "key", "site", F.posexplode(_lines()).alias("position", "line")
    )
    trimmed = exploded.withColumn(
        "line", F.btrim("line", F.lit(_WHITESPACE_CHARS))
    ).where("line != ''")
    lines = stage(trimmed.withColumn("line", F.unhex(F.md5("line"))))

    matches = skew_join(
        lines, find_boilerplate_lines(lines, min_sites), "line", "left_semi"
    )
    if min_texts > 1:
        matches = stage(matches.withColumn("site", F.col("key.text_hash")))
        matches = skew_join(
            matches, find_boilerplate_lines(matches, min_texts), "line", "left_semi"
        )
    positions_to_drop = stage(
        matches.groupBy("key").agg(F.collect_set("position").alias("cut"))
    )
    release(lines)

    joined = docs.select(join_key, F.struct("*").alias("row")).join(
        positions_to_drop, "key", "left"
    )
    text = F.col("row.text")
    text_lines = _lines("row.text")
    cleaned = (
        F.col("row")
        .withField(
            "text",
            F.when(F.isnull("cut"), text).otherwise(_drop_lines(text_lines, "cut")),
        )
        .withField("n_lines", F.zeroifnull(F.array_size(text_lines)).cast("long"))
        .withField("n_removed_lines", F.zeroifnull(F.array_size("cut")).cast("long"))
    )
    return joined.select(cleaned.alias("row")).select("row.*")


def find_boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct ``site`` values.

    Each task builds a HyperLogLog sketch per line and the sketches are merged, so a line that is on
    every page shuffles one bounded-size row per task. Estimates near the threshold are replaced by
    exact counts.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", _HLL_PRECISION_BITS))
    approx_counts = lines.groupBy("line").agg(estimate.alias("sites"))
    candidates = stage(
        approx_counts.where(F.col("sites") >= min_sites * (1 - _HLL_ERROR_MARGIN))
    )
    exceeds_margin = F.col("sites") > min_sites * (1 + _HLL_ERROR_MARGIN)
    borderline = skew_join(
        lines, candidates.where(~exceeds_margin), "line", "left_semi", row_id="key"
    )
    exact_counts = borderline.groupBy("line").agg(
        F.count_distinct("site").alias("sites")
    )
    return (
        candidates.where(exceeds_margin)
        .union(exact_counts.where(F.col("sites") >= min_sites))
        .select("line")
    )


def _lines(text_col: str = "text") -> Column:
    return F.split(text_col, "\n")


def _drop_lines(lines: Column, positions_col: str) -> Column:
    """Join the lines back into a text, omitting those at the positions in ``positions_col``."""

    def join_remaining(line_array: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.array_size(line_array) - 1), positions_col
        )
        return F.array_join(
            F.transform(kept_positions, lambda pos: F.get(line_array, pos)), "\n"
        )

    # Binding the array to a lambda argument guarantees the text is split once, not once per line.
    return F.transform(F.array(lines), join_remaining)[0]
