"""Column functions that read the text the pages show: numbers, dates, URLs, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that page text may carry around a value, no-break space included.
_EDGE_SPACE = r"^[\s ]+|[\s ]+$"

# Call / put side from the contract name: ticker, YYMMDD, C or P, eight strike digits.
CONTRACT_SUFFIX = r"([CP])[0-9]{8}$"
CONTRACT_BODY = r"^[0-9]{6}[CP][0-9]{8}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(text) -> Column:
    """Removes surrounding white space, no-break space included."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def parse_decimal(text, precision: int = 18, scale: int = 4) -> Column:
    """Page number text such as '1,234.56' as a decimal; null if it is not a number."""
    cleaned = strip_edges(F.regexp_replace(_col(text), ",", ""))
    return cleaned.try_cast(f"decimal({precision},{scale})")


def parse_double(text, drop: str = ",+%") -> Column:
    """Cell text as a double after dropping the given characters; '-', '' or junk give null."""
    cleaned = _col(text)
    for ch in drop:
        cleaned = F.regexp_replace(cleaned, "\\" + ch if ch in "+%" else ch, "")
    cleaned = strip_edges(cleaned)
    return F.when(cleaned.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                  cleaned.try_cast("double"))


def parse_expiry_date(label) -> Column:
    """A label such as 'March 21, 2025' (English month name) as a date, else null."""
    label = _col(label)
    return F.when(
        label.rlike(r"^[A-Z][a-z]+ [0-9]{1,2}, [0-9]{4}$"),
        F.try_to_date(label, "MMMM d, yyyy"),
    )


def collector_option_type(contract_name) -> Column:
    """The collector's rule: 'Call' when an upper-case 'C' sits at 1-based position 6 or later."""
    name = _col(contract_name)
    return F.when(F.instr(F.substring(name, 6, 1 << 30), "C") > 0, F.lit("Call")).otherwise(
        F.lit("Put")
    )


def suffix_option_type(contract_name) -> Column:
    """'Call' or 'Put' from a 'C'/'P' plus eight-digit suffix, else null."""
    side = F.regexp_extract(_col(contract_name), CONTRACT_SUFFIX, 1)
    return F.when(side == "C", F.lit("Call")).when(side == "P", F.lit("Put"))


def contract_matches(contract_name, ticker) -> Column:
    """True when the name is the ticker, six date digits, 'C' or 'P' and eight digits."""
    name, ticker = _col(contract_name), _col(ticker)
    rest = F.substring(name, F.length(ticker) + 1, 1 << 30)
    return F.coalesce(name.startswith(ticker) & rest.rlike(CONTRACT_BODY), F.lit(False))


def chain_url(base: str, symbol, key) -> Column:
    """Option page URL: BASE/quote/SYM/options?p=SYM, plus '&date=KEY' when a key is given."""
    symbol = _col(symbol)
    url = F.concat(F.lit(base.rstrip("/") + "/quote/"), symbol, F.lit("/options?p="), symbol)
    return F.when(_col(key).isNull(), url).otherwise(F.concat(url, F.lit("&date="), _col(key)))


def url_query_param(url, name: str) -> Column:
    """Value of query parameter ``name`` of a URL, or null when it is absent."""
    value = F.regexp_extract(_col(url), r"[?&]" + name + r"=([^&#]*)", 1)
    present = _col(url).rlike(r"[?&]" + name + r"=")
    return F.when(present, value)


def parse_cell_long(text) -> Column:
    """Cell text as a long after dropping ',', '+' and '%'; '-', '' or junk give null."""
    cleaned = strip_edges(F.regexp_replace(_col(text), r"[,+%]", ""))
    return F.when(cleaned.rlike(r"^-?[0-9]+$"), cleaned.try_cast("long"))
