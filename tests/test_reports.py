"""Tests for report summaries and output files. The markup in the cells is synthetic test data."""

import re
from decimal import Decimal
from html import unescape
from itertools import groupby

import pytest

from tenorbook.plans import reporting
from tenorbook.reports import bundle, statements
from tenorbook.reports.html import html_report
from tenorbook.reports.summary import summarise
from tenorbook.reports.template import TemplateError, templated_report
from tenorbook.reports.text import text_report
from tenorbook.sources.book import Book
from tests.helpers import rows, new_session_with_settings, table, read_text_parts


@pytest.fixture
def listing(spark):
    return table(
        spark,
        "name string, `amount.eur` double",
        [("b<i>&amp;'\"", 12345678.5), (None, None), ("a😀", -2.0)],
    )


def write_and_read_report(document, outputs) -> str:
    document.write(outputs, "report")
    return read_text_parts(outputs.path("report"))


def test_summaries_cover_numeric_columns_and_sums_beyond_64_bits(spark):
    records = [
        (2**63 - 1, float("nan"), None, True, "1"),
        (2**63 - 2, 0.5, None, True, "2"),
    ]
    assert summarise(
        table(
            spark,
            "big bigint, ratio float, blank int, flag boolean, text string",
            records,
        )
    ) == {
        "total_rows": 2,
        "big_mean": Decimal(2**64 - 3) / 2,
        "big_sum": 2**64 - 3,
        "ratio_mean": 0.5,
        "ratio_sum": 0.5,
        "blank_mean": None,
        "blank_sum": 0,
    }


def test_text_report_aligns_by_code_point_and_avoids_scientific_notation(
    listing, outputs
):
    assert write_and_read_report(
        text_report(listing, ["name"]), outputs
    ).splitlines() == [
        "=== Report Summary ===",
        "  total_rows: 3",
        "  amount.eur_mean: 6172838.25",
        "  amount.eur_sum: 12345676.50",
        "",
        "=== Data ===",
        "       name  amount.eur",
        "       None         NaN",
        "         a😀       -2.00",
        "b<i>&amp;'\" 12345678.50",
    ]


@pytest.mark.parametrize("order_by", [["id"], []])
def test_large_report_preserves_order_across_part_files(spark, outputs, order_by):
    session = new_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    lines = write_and_read_report(
        text_report(session.range(999, -1, -1, 5), order_by), outputs
    ).splitlines()
    assert len(outputs.read("report").inputFiles()) > 1
    assert lines[0] == "=== Report Summary ==="
    assert list(map(int, lines[7:])) == sorted(range(1_000), reverse=not order_by)


def test_html_report_is_complete_and_escapes_content_once(listing, outputs):
    page = write_and_read_report(
        html_report(
            listing.withColumnRenamed("name", "<name>"), "R&D <2025>", ["<name>"]
        ),
        outputs,
    )
    assert page.startswith("<!doctype html>") and page.endswith("</html>\n")
    assert (
        "<title>R&amp;D &lt;2025&gt;</title>" in page
        and "<h1>R&amp;D &lt;2025&gt;</h1>" in page
    )
    assert "<th>&lt;name&gt;</th>" in page
    assert page.partition("<tbody>\n")[2].partition("</tbody>")[0].splitlines() == [
        "<tr><td>None</td><td>None</td></tr>",
        "<tr><td>a😀</td><td>-2.00</td></tr>",
        "<tr><td>b&lt;i&gt;&amp;amp;&#39;&#34;</td><td>12345678.50</td></tr>",
    ]


def test_template_renders_title_summary_columns_and_rows(listing, outputs):
    template = """\
{{ title }} of {{ summary.total_rows }}:{% for name in columns %} [{{ name }}]{% endfor %}{% for row in rows %}
{{ row.name }} = {{ row["amount.eur"] }} = {{ row[1] }} ({% for cell in row %}{{ cell }};{% endfor %}){% endfor %}
{# {{ a comment }} #}{% for key, value in summary.items() %}{{ key }}={{ value }} {% endfor %}
"""
    document = templated_report(
        listing.filter("name < 'b' OR name IS NULL"), template, "<All>", ["name"]
    )
    assert write_and_read_report(document, outputs).splitlines() == [
        "&lt;All&gt; of 2: [name] [amount.eur]",
        "None = None = None (None;None;)",
        "a😀 = -2.00 = -2.00 (a😀;-2.00;)",
        "total_rows=2 amount.eur_mean=-2.00 amount.eur_sum=-2.00 ",
    ]


def test_ledger_round_trips_through_default_template(spark, odd_book, outputs):
    parts = reporting.templated_report(spark, odd_book, location=outputs.location)
    page = read_text_parts(outputs.path(bundle.HTML))
    assert page == "".join(f"{part}\n" for _, part in sorted(rows(parts)))
    cards = re.findall("<article.*?</article>", page, re.DOTALL)
    rendered_rows = [
        [unescape(cell) for cell in re.findall("<p>(.*?)</p>", card, re.DOTALL)]
        for card in cards
    ]
    ledger = rows(Book(spark, odd_book).agreements, *reporting.LEDGER_COLUMNS)
    assert rendered_rows == sorted(
        [str(value) for value in agreement] for agreement in ledger
    )


def test_cell_values_are_not_evaluated_as_template_syntax(spark, outputs):
    df = table(spark, "text string", [["{{ title }}<"]])
    page = write_and_read_report(
        templated_report(df, "{% for row in rows %}{{ row.text }}{% endfor %}"), outputs
    )
    assert page.strip() == "{{ title }}&lt;"


@pytest.mark.parametrize(
    "template",
    [
        "{{ author }}",
        "{{ title|upper }}",
        "{{ title.__class__ }}",
        "{{ rows }}",
        "{% if title %}x{% endif %}",
        "{% for row in rows %}",
        "{% for row in rows %}{{ row.colour }}{% endfor %}",
        "{% for row in rows %}{% endfor %}{% for row in rows %}{% endfor %}",
        "{% for one in rows %}{% for other in rows %}{% endfor %}{% endfor %}",
    ],
)
def test_invalid_or_unsupported_templates_are_rejected(listing, template):
    with pytest.raises(TemplateError):
        templated_report(listing, template)


def test_bundle_formats_are_consistent_and_overwrite_previous_output(
    spark, listing, outputs
):
    bundle.write_report_bundle(spark.range(50), outputs)
    bundle.write_report_bundle(listing, outputs, "Listing", ["name"])
    expected_stats = (3, 3, Decimal("6172838.25"), Decimal("12345676.50"))
    assert rows(bundle.read_back_bundle(outputs)) == [
        ("csv", *expected_stats),
        ("html", *expected_stats),
        ("text", *expected_stats),
    ]


def test_cells_resembling_summary_lines_do_not_affect_bundle_statistics(spark, outputs):
    statuses = [
        ("x\n  total_rows: 99\ny", 1),
        ("\n  amount_sum: 7\nstatus amount", 2),
        (None, 3),
    ]
    bundle.write_report_bundle(
        table(spark, "status string, amount int", statuses),
        outputs,
        order_by=["status"],
    )
    assert rows(bundle.read_back_bundle(outputs)) == [
        (file_format, 3, 3, 2, 6) for file_format in ("csv", "html", "text")
    ]


def test_floats_are_rendered_without_rounding(spark, outputs):
    expected_text = {
        0.004: "0.004",
        0.12345: "0.12345",
        1e-7: "0.0000001",
        100.0: "100.00",
        0.0: "0.00",
        1e-30: "1.0E-30",
    }
    report = write_and_read_report(
        text_report(table(spark, "share double", [[value] for value in expected_text])),
        outputs,
    )
    assert report.split()[-len(expected_text) :] == list(expected_text.values())


def test_bundle_exports_nested_columns_as_json(spark, outputs):
    bundle.write_report_bundle(
        spark.sql("SELECT array(named_struct('name', 'a')) AS records"), outputs
    )
    assert rows(outputs.read(bundle.CSV)) == [('[{"name":"a"}]',)]


def test_customer_statement_lines_are_contiguous_and_ordered(spark, odd_book, outputs):
    book = Book(spark, odd_book)
    lines = statements.statement_lines(
        book.customers, book.agreements, book.payments, 2024
    )
    by_customer = groupby(
        sorted(rows(statements.write_statements(lines, outputs))), lambda row: row[0]
    )
    expected = [
        "".join(f"{line}\n" for *_, line in statement) for _, statement in by_customer
    ]
    actual = [
        f"Statement{body}"
        for body in read_text_parts(outputs.path("statements")).split("Statement")[1:]
    ]
    assert expected and sorted(actual) == sorted(expected)
