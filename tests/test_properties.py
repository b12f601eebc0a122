"""Report properties on generated transaction tables, against plain Python arithmetic.

Tables are generated with one reporter holding a large share of the rows,
nulls in every column, amounts from negative corrections to the top of the
decimal range, and halves that must round away from zero. Every result must
equal the plain computation, whatever the partitioning of the input.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import sorted_rows
from tradeflux.operators import reports

TX_DDL = "country string, year int, category string, flow string, amount decimal(18,2)"

# Made-up labels, including variant spellings that must stay distinct.
COUNTRIES = ["Valdoria", "VALDORIA", "Valdoria ", "Côte d'Or", "Ulesh, Rep. of"]
FLOWS = ["Import", "Export", "Re-Export", "export"]
CATEGORIES = ["01_live", "10_cereals", "99_other"]

amounts = st.one_of(
    st.none(),
    st.integers(min_value=-(10**17) + 1, max_value=10**17 - 1).map(lambda c: Decimal(c).scaleb(-2)),
    st.integers(min_value=-5, max_value=5).map(lambda k: Decimal(k) + Decimal("0.50")),
)
rows = st.tuples(
    st.one_of(st.none(), st.sampled_from(COUNTRIES)),
    st.one_of(st.none(), st.integers(min_value=1990, max_value=1993)),
    st.one_of(st.none(), st.sampled_from(CATEGORIES)),
    st.one_of(st.none(), st.sampled_from(FLOWS)),
    amounts,
)
tables = st.tuples(
    st.lists(rows, min_size=1, max_size=60),
    st.lists(amounts, min_size=0, max_size=60),
    st.integers(min_value=1, max_value=7),
)


def _hot(generated):
    """The generated rows plus a hot reporter holding a third or more of them."""
    base, hot_amounts, partitions = generated
    needed = len(base) // 2 + 1
    cycle = hot_amounts or [Decimal("1.00")]
    hot_amounts = (cycle * (needed // len(cycle) + 1))[: max(needed, len(hot_amounts))]
    hot = [("Valdoria", 1991, "01_live", "Import", a) for a in hot_amounts]
    return base + hot, partitions


def _whole_mean(values):
    if not values:
        return None
    return int((sum(values) / len(values)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _frame(spark, data, partitions):
    return spark.createDataFrame(data, TX_DDL).repartition(partitions)


PROPERTY = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@PROPERTY
@given(generated=tables)
def test_counts_and_means_equal_plain_arithmetic(spark, generated):
    data, partitions = _hot(generated)
    tx = _frame(spark, data, partitions)
    by_year = defaultdict(int)
    values = defaultdict(list)
    for country, year, _, flow, amount in data:
        by_year[year] += 1
        values[(country, year, flow)]  # every group appears, even without amounts
        if amount is not None:
            values[(country, year, flow)].append(amount)
    assert sorted_rows(reports.count_by_year(tx).collect()) == sorted_rows(by_year.items())
    expected = [(c, y, f, _whole_mean(v), len(v)) for (c, y, f), v in values.items()]
    got = reports.avg_amount_by_country_year_flow(tx).collect()
    assert sorted_rows(got) == sorted_rows(expected)


@PROPERTY
@given(generated=tables)
def test_extremes_equal_plain_max_and_min(spark, generated):
    data, partitions = _hot(generated)
    tx = _frame(spark, data, partitions)
    groups = defaultdict(list)
    for country, year, _, _, amount in data:
        groups[(year, country)]
        if amount is not None:
            groups[(year, country)].append(amount)
    expected = [(y, c, max(v) if v else None, min(v) if v else None) for (y, c), v in groups.items()]
    assert sorted_rows(reports.extremes_by_year_country(tx).collect()) == sorted_rows(expected)
    all_values = [a for *_, a in data if a is not None]
    overall = reports.extremes_overall(tx).first()
    assert tuple(overall) == (max(all_values, default=None), min(all_values, default=None), len(data))


# Field text: letters, spaces, separators and quotes, never a line break.
field_text = st.text(alphabet=st.sampled_from(list('ab ;"é\t,')), max_size=8)


@PROPERTY
@given(rows=st.lists(st.lists(field_text, min_size=1, max_size=6), min_size=1, max_size=25))
def test_split_fields_reads_what_a_csv_writer_wrote(spark, rows):
    import csv
    import io

    from pyspark.sql import functions as F

    from tradeflux.functions.delimited import split_fields

    lines = []
    for fields in rows:
        out = io.StringIO()
        csv.writer(out, delimiter=";", quotechar='"', lineterminator="\n").writerow(fields)
        lines.append(out.getvalue()[:-1])
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.fields for r in df.select("i", split_fields(F.col("line")).alias("fields")).collect()}
    assert [got[i] for i in range(len(rows))] == rows
