import datetime as dt
import os
from chainlens.sources.html_pages import parse_page

HEADER10 = ["Contract Name", "Strike", "Last Price", "Bid", "Ask", "Change", "% Change",
            "Volume", "Open Interest", "Implied Volatility"]


def _table(header, rows, closed=True):
    head = "".join(f"<th>{h}</th>" for h in header)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + ("</tr>" if closed else "") for r in rows)
    return f"<table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"


def _page(calls, puts, price="1,234.50", notice="As of 4:00PM EST. Market closed.", options=None, end="</body></html>"):
    options = options if options is not None else [("1742515200", "March 21, 2025")]
    opts = "".join(f'<option value="{k}">{t}</option>' for k, t in options)
    return (
        "<html><body><div id='quote-header-info'><div><h1>X</h1></div><div><div><div>"
        f"<span>{price}</span><span>+1</span></div></div></div></div>"
        f"<div id='quote-market-notice'><span>{notice}</span></div>"
        f"<select>{opts}</select>{calls}{puts}"
        "<table><tr><th>Previous Close</th></tr><tr><td>1</td></tr></table>" + end
    )


# Made-up chain rows for the tests; values are invented.
CALL = ["AB250321C00010000", "10.00", "1,001.5", "-", "2.10", "+0.05", "+1.25%", "1,234", "56", "31.40%"]
PUT = ["AB250321P00010000", "10.00", "0.50", "0.40", "0.60", "-0.05", "-2.00%", "-", "7", "28.00%"]


def test_parse_page_reads_header_dropdown_and_tables():
    html = _page(_table(HEADER10, [CALL]), _table(HEADER10, [PUT]),
                 options=[("1", "March 21, 2025"), ("2", ""), ("3", "April 17, 2025")])
    p = parse_page(html, "quote-header-info", "quote-market-notice")
    assert p["price_text"] == "1,234.50"
    assert p["notice"] == "As of 4:00PM EST. Market closed."
    assert [o["text"] for o in p["options"]] == ["March 21, 2025", "April 17, 2025"]
    assert [len(t["header"]) for t in p["tables"]] == [10, 10, 1]
    assert p["tables"][0]["rows"] == [CALL]


def test_truncated_rows_and_entities():
    html = "<table><tr><th>A &amp; B</th></tr><tr><td> x&nbsp;</td></tr><tr><td>cut"
    p = parse_page(html, "a", "b")
    assert p["tables"][0]["header"] == ["A & B"]
    assert p["tables"][0]["rows"] == [["x"]]


def test_nested_tables_keep_their_own_rows():
    html = "<table><tr><th>H</th></tr><tr><td>o<table><tr><td>i</td></tr></table></td></tr></table>"
    p = parse_page(html, "a", "b")
    assert [t["table_pos"] for t in p["tables"]] == [0, 1]
    assert p["tables"][0]["rows"] == [["oi"]]
    assert p["tables"][1]["rows"] == [["i"]]


def _pages_df(spark, rows):
    schema = ("page_id long, pull_id long, symbol string, resolved_symbol string, download_ts timestamp_ntz, "
              "attempt int, requested_url string, landed_url string, expiration_key string, "
              "expiration_label string, html string")
    return spark.createDataFrame(rows, schema)


def _row(page_id, html, attempt=1, landed="u", key="1742515200", pull=1):
    ts = dt.datetime(2025, 3, 3, 10, 0, 0)
    return (page_id, pull, "AB", "AB", ts, attempt, "u", landed, key, "March 21, 2025", html)
