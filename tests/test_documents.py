"""HTML helpers, filename rules, ticker patterns and chunking on small invented rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from lakegraph.functions.html import UNTITLED, block_texts, page_text, page_title
from lakegraph.operators.documents import chunk_text
from lakegraph.functions.text import document_type, ticker_tokens


def test_title_rules():
    assert page_title("<html><head><TITLE lang='en'> A &amp;  <b>B</b>\n C </TITLE></head>") == "A & B C"
    assert page_title("<p>no title</p>") == UNTITLED
    assert page_title("<title>   </title>") == UNTITLED
    assert page_title("") == UNTITLED
    assert page_title(None) == UNTITLED
    assert page_title("<title>First</title><title>Second</title>") == "First"


def test_blocks_skip_scripts_and_keep_nesting():
    html = (
        "<html><head><title>T</title><style>p {}</style></head><body>"
        "<script>var s = '</p><p>fake';</script>"
        "<h1>Head</h1><!-- <p>comment</p> --><p>One &lt;two&gt;</p>"
        "<ul><li>a<li>b</ul><p>  </p><div>outside</div><p>café"
    )
    assert block_texts(html) == ["Head", "One <two>", "ab", "b", "café"]
    assert page_text(html) == "Head\n\nOne <two>\n\nab\n\nb\n\ncafé"


def test_blocks_tolerate_truncation():
    assert block_texts("<p>cut off <b>mid") == ["cut offmid"]
    assert block_texts(None) == []


def test_filename_rules(spark):
    names = [
        "Customer_Profile_x.html", "company_analysis_1.html", "QUARTERLY_REPORT_a.html",
        "bank_profile_2.html", "bank_branch_3.html", "investment_strategy_guide_4.html",
        "investment_notes.html", "market_analysis_5.html", "compliance_6.html", "notes_7.html",
    ]
    df = spark.createDataFrame([(n,) for n in names], "filename string")
    got = [r[0] for r in df.select(document_type("filename")).collect()]
    assert got == [
        "customer_profile", "company_analysis", "company_report", "bank_profile", "bank_branch",
        "investment_guide", "unknown", "market_analysis", "regulatory", "unknown",
    ]


def test_ticker_pattern(spark):
    texts = [
        "Holds Zentri (ZESC) and ESG, AI. ABCDEF XY",
        "x(AB)y _CD eéFG HI",
        None,
        "(ABCDEF) (ab) GOOG.",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = [r[0] for r in df.orderBy("id").select(ticker_tokens("text")).collect()]
    assert got == [["ZESC", "ESG", "AI", "XY"], ["AB", "HI"], [], ["GOOG"]]


def _chunks(spark, text, size, overlap):
    df = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    return sorted(chunk_text(df, "doc_id", "text", size, overlap).collect(), key=lambda r: r["index"])


@settings(max_examples=25, deadline=None)
@given(
    text=st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), min_size=0, max_size=60),
    size=st.integers(min_value=1, max_value=12),
    data=st.data(),
)
def test_chunks_rebuild_text(spark, text, size, data):
    overlap = data.draw(st.integers(min_value=0, max_value=size - 1))
    rows = _chunks(spark, text, size, overlap)
    if not text:
        assert rows == []
        return
    step = size - overlap
    rebuilt = rows[0]["text"] + "".join(r["text"][overlap:] for r in rows[1:])
    assert rebuilt == text
    for i, r in enumerate(rows):
        assert r["index"] == i and r["start"] == i * step and len(r["text"]) <= size
        assert r["next_chunk_id"] == (f"1:{i + 1}" if i < len(rows) - 1 else None)
    assert rows[-1]["start"] + size >= len(text)
    assert len(rows) == 1 or rows[-2]["start"] + size < len(text)


def test_chunk_parameters_checked(spark):
    import pytest

    for size, overlap in [(0, 0), (5, 5), (5, -1)]:
        with pytest.raises(ValueError):
            _chunks(spark, "abc", size, overlap)
