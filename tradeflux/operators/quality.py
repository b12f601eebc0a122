"""Data-quality reviews of landed declarations, run before the reports count them.

The reports take rows as delivered, so repeated deliveries count each time and
variant spellings of a label are separate groups. Two reviews size both
effects so they can be fixed where the data comes from:

* ``duplicate_deliveries``: every delivered line id (``record_id``) that
  arrived more than once, with the number of copies, how many different
  versions of the declared values they carry, and when the first and last
  copy arrived.
* ``label_variants``: every reporter, flow or chapter label that differs from
  its group's usual spelling only by letter case or surrounding spaces, with
  the rows behind each spelling.

A third review traces the extremes the reports print back to the declarations
that hold them (``extreme_declarations_by_year``), so outlying values can be
checked against their source.

Each has a reference statement in SQL over a view named ``trade_records``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflux.operators.joins import join_with_small
from tradeflux.session import checkpoint_root

# The declared values of a delivered line: every column but its id and its
# arrival time. Two copies of a line are the same version when these agree.
DECLARED_VALUE_COLUMNS = [
    "country_or_area",
    "year",
    "comm_code",
    "commodity",
    "flow",
    "trade_usd",
    "weight_kg",
    "quantity_name",
    "quantity",
    "category",
]

# Label columns whose spellings are compared.
LABEL_COLUMNS = ["country_or_area", "flow", "category"]

# Leading or trailing white space of a label: the Unicode White_Space
# characters (ASCII blanks and controls, next line, no-break space, the
# typographic spaces, line and paragraph separators), written so that Java's
# and RE2's regular expressions read it alike.
_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SURROUNDING_SPACE_PATTERN = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"


def version_fingerprint(columns: list[str] = DECLARED_VALUE_COLUMNS) -> Column:
    """A 96-bit fingerprint of the declared values of a row, never null.

    Each value is preceded by its null flag, so ``(x, null)`` and
    ``(null, x)`` differ. Two independent hashes (64-bit xxHash and 32-bit
    Murmur3) are kept side by side; different values share a fingerprint
    with probability about 2^-96.
    """
    parts: list[Column] = []
    for name in columns:
        parts += [F.isnull(F.col(name)), F.col(name)]
    return F.struct(F.xxhash64(*parts).alias("h64"), F.hash(*parts).alias("h32"))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Every ``record_id`` delivered more than once.

    Columns: ``record_id, n_copies, n_versions, values_differ,
    first_received_at, last_received_at``. ``n_versions`` counts the distinct
    versions of the declared values among the copies; ``values_differ`` is
    ``n_versions > 1``.

    Only narrow rows (id, fingerprint, count, arrival times) are shuffled,
    twice: first by (id, fingerprint), after Spark combined the copies of each
    version map-side, then by id with one row per version. An id repeated very
    many times, even in many versions, is thus spread over tasks by version
    before its few per-version rows meet; no set of versions is ever held
    whole in one task.
    """
    per_id = records.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct(version_fingerprint()).alias("n_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_id.where(F.col("n_copies") > 1).select(
        "record_id",
        "n_copies",
        "n_versions",
        (F.col("n_versions") > 1).alias("values_differ"),
        "first_received_at",
        "last_received_at",
    )


DUPLICATE_DELIVERIES_SQL = (
    "SELECT record_id, count(*) AS n_copies, "
    "count(DISTINCT (" + ", ".join(DECLARED_VALUE_COLUMNS) + ")) AS n_versions, "
    "count(DISTINCT (" + ", ".join(DECLARED_VALUE_COLUMNS) + ")) > 1 AS values_differ, "
    "min(received_at) AS first_received_at, max(received_at) AS last_received_at "
    "FROM trade_records GROUP BY record_id HAVING count(*) > 1"
)


def _normalised(label: Column) -> Column:
    return F.lower(F.regexp_replace(label, SURROUNDING_SPACE_PATTERN, ""))


def label_variants(records: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Labels that differ from their group's usual spelling only by case or surrounding spaces.

    Labels of one column are grouped by their lower-cased form without
    leading or trailing white space (``SURROUNDING_SPACE_PATTERN``).
    The group's canonical spelling is its most frequent one (ties: the first
    in byte order). One row per other spelling: ``field`` (the column),
    ``label``, ``canonical_label``, ``n_rows`` (rows with the label) and
    ``n_canonical_rows``. Nulls are not labels.

    One scan and one aggregation: each row yields one (column, label) pair
    per label column, which Spark counts map-side, so the shuffle and the
    window that picks the canonical spelling see one row per distinct label.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("label")) for c in columns])
    )
    counts = (
        records.select(pairs.alias("pair"))
        .select("pair.field", "pair.label")
        .where(F.col("label").isNotNull())
        .groupBy("field", "label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    group = Window.partitionBy("field", _normalised(F.col("label"))).orderBy(
        F.col("n_rows").desc(), F.col("label").asc()
    )
    ranked = counts.select(
        "field",
        "label",
        "n_rows",
        F.first("label").over(group).alias("canonical_label"),
        F.first("n_rows").over(group).alias("n_canonical_rows"),
    )
    return ranked.where(F.col("label") != F.col("canonical_label")).select(
        "field", "label", "canonical_label", "n_rows", "n_canonical_rows"
    )


def _label_counts_sql(column: str) -> str:
    return (
        f"SELECT '{column}' AS field, {column} AS label, count(*) AS n_rows "
        f"FROM trade_records WHERE {column} IS NOT NULL GROUP BY {column}"
    )


LABEL_VARIANTS_SQL = (
    "WITH counts AS ("
    + " UNION ALL ".join(_label_counts_sql(c) for c in LABEL_COLUMNS)
    + "), ranked AS (SELECT field, label, n_rows, "
    "first_value(label) OVER w AS canonical_label, first_value(n_rows) OVER w AS n_canonical_rows "
    f"FROM counts WINDOW w AS (PARTITION BY field, lower(regexp_replace(label, '{SURROUNDING_SPACE_PATTERN}', '', 'g')) "
    "ORDER BY n_rows DESC, label ASC)) "
    "SELECT field, label, canonical_label, n_rows, n_canonical_rows FROM ranked "
    "WHERE label <> canonical_label"
)


# Fields shown for the declaration that holds an extreme.
DECLARATION_FIELDS = ["country_or_area", "comm_code", "flow"]


def extreme_declarations_by_year(records: DataFrame) -> DataFrame:
    """Per year, the declarations that hold the year's largest and smallest value.

    One row per year (a null year is one group) that has a non-null
    ``trade_usd``: ``max_amount``, ``n_max_rows`` (rows holding it), and the
    holder with the smallest ``record_id`` (``max_record_id``,
    ``max_country``, ``max_comm_code``, ``max_flow``), then the same for the
    minimum. Copies of the chosen ``record_id`` that differ in those fields
    are settled by the smallest (country, code, flow) in byte order, nulls
    first.

    Every step over the declarations is a hash aggregation or a broadcast of
    one row per year (size checked), so a year or a value held by a large share
    of rows is combined map-side: (1) per year the largest and smallest value;
    (2) the rows holding one of them; (3) per year and side the number of such
    rows and the smallest id; (4) the fields of that id, where only copies of
    one delivered line remain.
    """
    valued = records.where(F.col("trade_usd").isNotNull()).select(
        "record_id", "year", "trade_usd", *DECLARATION_FIELDS
    )
    extremes = valued.groupBy("year").agg(
        F.max("trade_usd").alias("max_amount"), F.min("trade_usd").alias("min_amount")
    )
    keyed = extremes.select(F.col("year").alias("x_year"), "max_amount", "min_amount")
    joined = join_with_small(
        valued, keyed, F.col("year").eqNullSafe(F.col("x_year")), "inner"
    )
    sides = F.filter(
        F.array(
            F.when(F.col("trade_usd") == F.col("max_amount"), F.lit("max")),
            F.when(F.col("trade_usd") == F.col("min_amount"), F.lit("min")),
        ),
        lambda side: side.isNotNull(),
    )
    # The rows holding an extreme are read three times below; a reliable
    # checkpoint computes them once and cuts the lineage back to the scan.
    checkpoint_root(records.sparkSession)
    holders = (
        joined.where((F.col("trade_usd") == F.col("max_amount")) | (F.col("trade_usd") == F.col("min_amount")))
        .select("record_id", "year", "trade_usd", *DECLARATION_FIELDS, F.explode(sides).alias("side"))
        .checkpoint(eager=True)
    )
    chosen = holders.groupBy("year", "side").agg(
        F.max("trade_usd").alias("amount"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("record_id").alias("record_id"),
    )
    # The rows of the chosen ids: copies of one delivered line per year and side.
    ids = chosen.select(F.col("year").alias("c_year"), F.col("side").alias("c_side"), F.col("record_id").alias("c_id"))
    copies = holders.join(
        ids,
        F.col("year").eqNullSafe(F.col("c_year")) & (F.col("side") == F.col("c_side"))
        & (F.col("record_id") == F.col("c_id")),
        "left_semi",
    )
    fields = copies.groupBy("year", "side").agg(F.min(F.struct(*DECLARATION_FIELDS)).alias("holder")).select(
        F.col("year").alias("f_year"), F.col("side").alias("f_side"), "holder"
    )
    per_side = chosen.join(
        fields, F.col("year").eqNullSafe(F.col("f_year")) & (F.col("side") == F.col("f_side"))
    )
    outputs = {
        "amount": "{}_amount",
        "n_rows": "n_{}_rows",
        "record_id": "{}_record_id",
        "holder.country_or_area": "{}_country",
        "holder.comm_code": "{}_comm_code",
        "holder.flow": "{}_flow",
    }
    # Two rows per year, one per side, folded into one.
    folded = per_side.groupBy("year").agg(
        *[
            F.max(F.when(F.col("side") == side, F.col(source))).alias(name.format(side))
            for side in ("max", "min")
            for source, name in outputs.items()
        ]
    )
    return folded


def _extreme_holder_sql(side: str, order: str) -> str:
    nulls = "NULLS FIRST"
    return (
        f"{side} AS (SELECT year, trade_usd AS {side}_amount, count(*) OVER (PARTITION BY year) AS n_{side}_rows, "
        f"record_id AS {side}_record_id, country_or_area AS {side}_country, comm_code AS {side}_comm_code, "
        f"flow AS {side}_flow, row_number() OVER (PARTITION BY year ORDER BY record_id, country_or_area {nulls}, "
        f"comm_code {nulls}, flow {nulls}) AS rn FROM trade_records t WHERE trade_usd = "
        f"(SELECT {order}(trade_usd) FROM trade_records u WHERE u.year IS NOT DISTINCT FROM t.year))"
    )


EXTREME_DECLARATIONS_BY_YEAR_SQL = (
    "WITH "
    + _extreme_holder_sql("max", "max")
    + ", "
    + _extreme_holder_sql("min", "min")
    + " SELECT max.year, max_amount, n_max_rows, max_record_id, max_country, max_comm_code, max_flow, "
    "min_amount, n_min_rows, min_record_id, min_country, min_comm_code, min_flow "
    "FROM max JOIN min ON max.year IS NOT DISTINCT FROM min.year WHERE max.rn = 1 AND min.rn = 1"
)
