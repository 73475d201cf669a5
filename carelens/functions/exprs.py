"""Column expressions shared by every operator.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python per row.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- text parsing


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def worked_out_once(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is worked out a single time even if ``use`` needs it
    for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def nonblank(col) -> Column:
    """The value itself when it has non-space content, else null (untrimmed)."""
    c = _c(col)
    return F.when(F.trim(c) != "", c)


def trimmed_nonblank(col) -> Column:
    """The trimmed value, or null when blank or null."""
    t = F.trim(_c(col))
    return F.when(t != "", t)


def to_number(col) -> Column:
    """Lenient numeric parse: trims, returns null for blank or junk.

    Only digits, sign, point and exponent count: a cast alone would also take
    type suffixes, as in ``12D``.
    """
    t = F.trim(_c(col))
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def to_whole(col, type_: str = "bigint") -> Column:
    """Lenient whole-number parse: integer text only, anything else null."""
    return F.trim(_c(col)).try_cast(type_)


def to_int(col) -> Column:
    return to_whole(col, "int")


def flag(col, *yes: str) -> Column:
    """True when the text is exactly one of ``yes`` (default ``'Y'``); never null."""
    return F.coalesce(_c(col).isin(*(yes or ("Y",))), F.lit(False))


def lpad_keep(col, width: int) -> Column:
    """Left-pad with zeros to ``width`` without ever truncating longer values."""
    c = _c(col)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def plan_key(contract="CONTRACT_ID", plan="PLAN_ID", segment="SEGMENT_ID") -> Column:
    """``contract_plan_segment``; null when any part is null."""
    return F.concat(_c(contract), F.lit("_"), _c(plan), F.lit("_"), _c(segment))


def contract_plan(contract="CONTRACT_ID", plan="PLAN_ID") -> Column:
    return F.concat(_c(contract), F.lit("_"), _c(plan))


# ------------------------------------------------------------------- rounding


def round_even(col, digits: int) -> Column:
    """Round half to even on the binary value, as pandas and NumPy do.

    ``rint(x * 10^d) / 10^d``; Spark's ``bround`` works on the decimal
    rendering instead and disagrees on values such as 2.675.
    """
    scale = float(10**digits)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def pct_half_up(hits, total) -> Column:
    """``floor(1000 * hits / total + 0.5) / 10``: a one-decimal percentage, halves up."""
    return F.floor(F.lit(1000.0) * _c(hits) / _c(total) + F.lit(0.5)) / F.lit(10.0)


def safe_div(num, den) -> Column:
    """Null when the divisor is zero or null (instead of an ANSI error)."""
    return F.try_divide(_c(num), _c(den))


# ------------------------------------------------------------ name handling


def _fold_tables() -> tuple[str, str, list[tuple[str, str]]]:
    """Accent folding derived from Unicode compatibility decomposition.

    For every character of the Latin, Latin-1 and full-width blocks, decompose
    it (NFKD) and drop combining marks. One-character results feed
    ``translate``; longer ones (ligatures, fractions) become replacements.
    """
    ranges = [(0x00A0, 0x0250), (0x1E00, 0x1F00), (0xFB00, 0xFB07), (0xFF01, 0xFF5F)]
    src, dst, multi = [], [], []
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            dec = unicodedata.normalize("NFKD", ch)
            base = "".join(c for c in dec if not unicodedata.combining(c))
            if base == ch:
                continue
            if len(base) == 1:
                src.append(ch)
                dst.append(base)
            else:
                multi.append((ch, base))
    return "".join(src), "".join(dst), multi


_FOLD_FROM, _FOLD_TO, _FOLD_MULTI = _fold_tables()
# Combining marks that arrive already decomposed are removed outright.
_COMBINING_RE = "[\\x{0300}-\\x{036F}]"


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fold_sql(x: str) -> str:
    """SQL text of accent folding applied to the SQL expression ``x``."""
    expanded = x
    for ch, base in _FOLD_MULTI:
        expanded = f"replace({expanded}, {_sql_text(ch)}, {_sql_text(base)})"
    multi_class = "[" + "".join(ch for ch, _ in _FOLD_MULTI) + "]"
    guarded = f"CASE WHEN {x} RLIKE {_sql_text(multi_class)} THEN {expanded} ELSE {x} END"
    folded = f"translate({guarded}, {_sql_text(_FOLD_FROM)}, {_sql_text(_FOLD_TO)})"
    return f"regexp_replace({folded}, {_sql_text(_COMBINING_RE)}, '')"


def _sql_ref(name: str) -> str:
    """SQL reference to a (possibly nested, dot-separated) column name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def fold_accents(col) -> Column:
    """Strip accents and expand ligatures (as NFKD followed by dropping marks).

    For a column name this is one SQL expression, analysed in a single call.
    """
    if isinstance(col, str):
        return F.expr(_fold_sql(_sql_ref(col)))
    return _fold_column(col)


def _fold_column(column: Column) -> Column:
    c = column
    expanded = reduce(lambda acc, kv: F.replace(acc, F.lit(kv[0]), F.lit(kv[1])), _FOLD_MULTI, c)
    multi_class = "[" + "".join(ch for ch, _ in _FOLD_MULTI) + "]"
    c = F.when(c.rlike(multi_class), expanded).otherwise(c)
    c = F.translate(c, _FOLD_FROM, _FOLD_TO)
    return F.regexp_replace(c, _COMBINING_RE, "")


def normalize_name(col) -> Column:
    """Comparison key: accent-free upper case, anything but A-Z/0-9 to a space,
    runs of spaces collapsed, trimmed."""
    if isinstance(col, str):
        folded = _fold_sql(_sql_ref(col))
        return F.expr(f"trim(regexp_replace(regexp_replace(upper({folded}), '[^A-Z0-9 ]', ' '), ' +', ' '))")
    c = F.upper(fold_accents(col))
    c = F.regexp_replace(c, "[^A-Z0-9 ]", " ")
    return F.trim(F.regexp_replace(c, " +", " "))


# Trailing place designators removed from county names, tried in this order.
COUNTY_DESIGNATORS = (
    "CITY AND BOROUGH", "CENSUS AREA", "MUNICIPALITY", "MUNICIPIO",
    "BOROUGH", "COUNTY", "PARISH", "DISTRICT", "ISLAND",
)
_DESIGNATOR_RE = " (" + "|".join(COUNTY_DESIGNATORS) + ")$"


def strip_designator(norm_col) -> Column:
    """Remove one trailing designator word group (never ``CITY``) from a normalized name."""
    return F.trim(F.regexp_replace(_c(norm_col), _DESIGNATOR_RE, ""))


# --------------------------------------------------------------- code lookups

# USPS codes by normalized state or territory name (keys already normalized).
STATE_CODES = {
    "ALABAMA": "AL", "ALASKA": "AK", "ARIZONA": "AZ", "ARKANSAS": "AR",
    "CALIFORNIA": "CA", "COLORADO": "CO", "CONNECTICUT": "CT", "DELAWARE": "DE",
    "DISTRICT OF COLUMBIA": "DC", "WASHINGTON D C": "DC",
    "FLORIDA": "FL", "GEORGIA": "GA",
    "HAWAII": "HI", "IDAHO": "ID", "ILLINOIS": "IL", "INDIANA": "IN",
    "IOWA": "IA", "KANSAS": "KS", "KENTUCKY": "KY", "LOUISIANA": "LA",
    "MAINE": "ME", "MARYLAND": "MD", "MASSACHUSETTS": "MA", "MICHIGAN": "MI",
    "MINNESOTA": "MN", "MISSISSIPPI": "MS", "MISSOURI": "MO", "MONTANA": "MT",
    "NEBRASKA": "NE", "NEVADA": "NV", "NEW HAMPSHIRE": "NH", "NEW JERSEY": "NJ",
    "NEW MEXICO": "NM", "NEW YORK": "NY", "NORTH CAROLINA": "NC",
    "NORTH DAKOTA": "ND", "OHIO": "OH", "OKLAHOMA": "OK", "OREGON": "OR",
    "PENNSYLVANIA": "PA", "RHODE ISLAND": "RI", "SOUTH CAROLINA": "SC",
    "SOUTH DAKOTA": "SD", "TENNESSEE": "TN", "TEXAS": "TX", "UTAH": "UT",
    "VERMONT": "VT", "VIRGINIA": "VA", "WASHINGTON": "WA",
    "WEST VIRGINIA": "WV", "WISCONSIN": "WI", "WYOMING": "WY",
    "PUERTO RICO": "PR", "GUAM": "GU", "VIRGIN ISLANDS": "VI",
    "U S VIRGIN ISLANDS": "VI", "AMERICAN SAMOA": "AS",
    "NORTHERN MARIANA ISLANDS": "MP",
}

# Medicare A/B administrative jurisdictions (MACs) and the states each serves.
MAC_JURISDICTIONS = {
    "JE": ["CA", "HI", "NV"],
    "JF": ["AK", "AZ", "ID", "MT", "ND", "OR", "SD", "UT", "WA", "WY"],
    "J5": ["IA", "KS", "MO", "NE"],
    "J6": ["IL", "MN", "WI"],
    "J8": ["IN", "MI"],
    "J15": ["KY", "OH"],
    "JH": ["AR", "CO", "LA", "MS", "NM", "OK", "TX"],
    "JL": ["DE", "DC", "MD", "NJ", "PA"],
    "JJ": ["AL", "GA", "TN"],
    "JM": ["NC", "SC", "VA", "WV"],
    "JN": ["FL"],
    "JK": ["CT", "ME", "MA", "NH", "NY", "RI", "VT"],
}


def map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def lookup(mapping: dict, key) -> Column:
    """``mapping[key]`` as a column; null for unknown or null keys."""
    k = _c(key)
    return F.when(k.isNotNull(), F.try_element_at(map_literal(mapping), k))


def state_code(state_name) -> Column:
    """USPS code for a state name in any case, spacing or punctuation."""
    return lookup(STATE_CODES, normalize_name(state_name))


def mac_for_state(state) -> Column:
    by_state = {s: mac for mac, states in MAC_JURISDICTIONS.items() for s in states}
    return lookup(by_state, state)


# ------------------------------------------------------------ status vectors


def status_char(pa, st, ql) -> Column:
    """One lowercase hex digit: ``1 + 2*PA + 4*ST + 8*QL``."""
    n = (F.lit(1) + F.when(_c(pa), 2).otherwise(0) + F.when(_c(st), 4).otherwise(0)
         + F.when(_c(ql), 8).otherwise(0))
    return F.lower(F.hex(n))


def status_flags(digit: int) -> tuple[bool, bool, bool]:
    """(pa, st, ql) of a status character's value, the reverse of ``status_char``."""
    return bool(digit & 2), bool(digit & 4), bool(digit & 8)


def restriction_label(pa, st, ql) -> Column:
    """'PA + ST + QL' style label of the flags present, or 'unrestricted'."""
    parts = F.concat_ws(" + ", F.when(_c(pa), F.lit("PA")), F.when(_c(st), F.lit("ST")),
                        F.when(_c(ql), F.lit("QL")))
    return F.when(parts == "", F.lit("unrestricted")).otherwise(parts)


# ---------------------------------------------------------------- cost labels


def money(col) -> Column:
    return F.concat(F.lit("$"), F.format_string("%.2f", _c(col).cast("double")))


def cost_label(cost_type, amt, min_amt, max_amt) -> Column:
    """Display text of one cost cell: 'n/a', '$4.00' or '25%, min $1.00, max $50.00'."""
    t, a, lo, hi = _c(cost_type), _c(amt), _c(min_amt), _c(max_amt)
    pct = F.floor(F.lit(100.0) * F.coalesce(a, F.lit(0.0)) + F.lit(0.5)).cast("bigint")
    coins = F.concat(
        pct.cast("string"), F.lit("%"),
        F.when(F.coalesce(lo, F.lit(0.0)) != 0, F.concat(F.lit(", min "), money(lo))).otherwise(F.lit("")),
        F.when(F.coalesce(hi, F.lit(0.0)) != 0, F.concat(F.lit(", max "), money(hi))).otherwise(F.lit("")),
    )
    return (F.when(t.isNull() | (t == 0), F.lit("n/a"))
            .when(t == 1, money(F.coalesce(a, F.lit(0.0))))
            .otherwise(coins))


def insulin_label(copay, coinsurance) -> Column:
    """Display text of one insulin cost cell: 'n/a', '$35.00', '25%' or both joined,
    of which the member pays the lesser."""
    copay, coins = _c(copay), _c(coinsurance)
    pct = F.concat(F.floor(F.lit(100.0) * coins + F.lit(0.5)).cast("bigint").cast("string"), F.lit("%"))
    return (F.when(copay.isNull() & coins.isNull(), F.lit("n/a"))
            .when(copay.isNull(), pct)
            .when(coins > 0, F.concat(money(copay), F.lit(" / "), pct, F.lit(", lesser applies")))
            .otherwise(money(copay)))


def sorted_join(col, sep: str = ",") -> Column:
    return F.array_join(F.array_sort(_c(col)), sep)
