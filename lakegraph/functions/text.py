"""Column expressions over document text: classification, tickers, company names, terms.

All of these run inside the JVM (regular expressions and higher-order array functions),
so they stay in whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Document types, in the order the filename rules are tried (first match wins).
DOCUMENT_TYPES = (
    "customer_profile",
    "company_analysis",
    "company_report",
    "bank_profile",
    "bank_branch",
    "investment_guide",
    "market_analysis",
    "regulatory",
    "unknown",
)

# A ticker: 2 to 5 capitals in parentheses, or standing alone (no word character before,
# then white space, a comma, a full stop or the end of text). (?U) makes \w and \s Unicode.
TICKER_PATTERN = r"(?U)(?<=\()[A-Z]{2,5}(?=\))|(?<!\w)[A-Z]{2,5}(?=\s|,|\.|$)"

# Company-like phrases: capitalised words ending in a corporate word, tried in this order
# with no closing word boundary ("Technologies" is cut to "Tech"); then capitalised words
# led by First, Second, Global, Pacific or National.
COMPANY_SUFFIX_PATTERN = (
    r"(?U)[A-Z][a-z]+(?:\s+[A-Z][a-z]+)*\s+"
    r"(?:Corp|Corporation|Inc|Company|Ltd|LLC|Solutions|Tech|Bank|Trust|Finance|Holdings)"
)
COMPANY_LEAD_PATTERN = r"(?U)(?:First|Second|Global|Pacific|National)\s+[A-Z][a-z]+(?:\s+[A-Z][a-z]+)*"

# A two-word personal name, after an optional "Customer Profile:" lead-in.
PROFILE_SUBJECT_PATTERN = r"(?U)(?:Customer\s+)?(?:Profile[:\s]+)?([A-Z][a-z]+\s+[A-Z][a-z]+)"
PROFILE_SUBJECT_WINDOW = 500

# Search terms: maximal runs of letters and digits, any script.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def document_type(filename) -> Column:
    """Type of a landed file from its name; case never matters, first rule wins."""
    f = F.lower(_col(filename))
    has = f.contains
    return (
        F.when(has("customer_profile"), "customer_profile")
        .when(has("company_analysis"), "company_analysis")
        .when(has("quarterly_report"), "company_report")
        .when(has("bank_profile"), "bank_profile")
        .when(has("bank_branch"), "bank_branch")
        .when(has("investment") & (has("guide") | has("strategy")), "investment_guide")
        .when(has("market_analysis"), "market_analysis")
        .when(has("regulatory") | has("compliance"), "regulatory")
        .otherwise("unknown")
    )


def _all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), group), F.array().cast("array<string>"))


def ticker_tokens(text) -> Column:
    """Distinct ticker-like tokens in order of first appearance; empty when none."""
    return F.array_distinct(_all_matches(_col(text), TICKER_PATTERN))


def company_phrases(text) -> Column:
    """Distinct company-like phrases: suffix-pattern matches first, then lead-word matches."""
    t = _col(text)
    return F.array_distinct(F.concat(_all_matches(t, COMPANY_SUFFIX_PATTERN), _all_matches(t, COMPANY_LEAD_PATTERN)))


def profile_subject(text) -> Column:
    """The first two-word personal name within the opening characters of a profile's text."""
    window = F.substring(_col(text), 1, PROFILE_SUBJECT_WINDOW)
    found = F.regexp_extract(window, PROFILE_SUBJECT_PATTERN, 1)
    return F.when(found != "", found)


def terms(text) -> Column:
    """Lower-cased runs of letters and digits, in order, repeats kept."""
    return _all_matches(F.lower(_col(text)), TERM_PATTERN)
