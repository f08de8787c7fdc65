"""Column helpers for text: header and cell normalisation, name parsing, labels.

All are native Column expressions, so they run inside whole-stage codegen and
work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext

from pyspark.sql import Column
from pyspark.sql import functions as F

from callwise.core import let, strip_ws

# A decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMBER_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"


def normalize_header(name: str) -> str:
    """Header name for matching: trimmed, lower-cased, white-space runs as ``_``."""
    return "_".join(name.strip().lower().split())


def is_blank(col: Column) -> Column:
    """True for null, empty or all-white-space (Unicode included) text."""
    return col.isNull() | (strip_ws(col) == "")


def _decimal_parts(text: Column) -> Column:
    """Struct of sign, digit string and decimal-point position of a number text."""
    sign = F.regexp_extract(text, _NUMBER_PARTS, 1)
    ip = F.regexp_extract(text, _NUMBER_PARTS, 2)
    fp = F.regexp_extract(text, _NUMBER_PARTS, 3)
    raw = F.regexp_extract(text, _NUMBER_PARTS, 4)
    # A null point marks an exponent too long to count with.
    ex = F.when(raw == "", F.lit(0)).otherwise(raw.try_cast("long"))
    point = F.when(F.abs(ex) < 10 ** 18, F.length(ip) + ex)
    return F.struct(sign.alias("sign"), F.concat(ip, fp).alias("digits"), point.alias("point"))


# Numbers with more zeros than this beside their digits keep an exponent.
_MOST_ZEROS = 1000


def _place_point(parts: Column) -> Column:
    """Canonical text from (sign, digits, point): zeros trimmed, point placed, no exponent.

    Only where that would take over 1,000 added zeros is the number written as its
    digits and an exponent, which is just as exact and unique.
    """
    front = F.ltrim(parts["digits"], F.lit("0"))
    # Digits without zeros at either end, and how far after their start the point stands.
    trimmed = F.struct(F.rtrim(front, F.lit("0")).alias("sig"), (parts["point"] - F.length(parts["digits"]) + F.length(front)).alias("far"))

    def body(number: Column) -> Column:
        sig, far, n = number["sig"], number["far"], F.length(number["sig"])
        return (F.when(sig == "", F.lit("0"))
                .when((far < -_MOST_ZEROS) | (far - n > _MOST_ZEROS), F.concat(sig, F.lit("e"), (far - n).cast("string")))
                .when(far <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -far.cast("int")), sig))
                .when(far >= n, F.rpad(sig, far.cast("int"), "0"))
                .otherwise(F.concat(sig.substr(F.lit(1), far.cast("int")), F.lit("."), sig.substr(far.cast("int") + 1, n))))

    text = let(trimmed, body)
    return F.when((parts["sign"] == "-") & F.translate(parts["digits"], "0", "").like("_%"), F.concat(F.lit("-"), text)).otherwise(text)


def canonical_decimal(text: Column) -> Column:
    """Exact decimal text without exponent, '+', leading or trailing zeros; -0 is '0'.

    ``text`` must already match :data:`NUMBER_PATTERN`. Works on the digit
    string itself, so any length of number stays exact.
    """
    return let(_decimal_parts(text), _place_point)


def normalize_cell(col: Column, ignore_case: bool = True) -> Column:
    """Comparison key of a text cell.

    Null or blank gives ``''``; text reading as a decimal number gives its
    canonical exact value; other text is trimmed (Unicode white space) and,
    by default, lower-cased, inner white space kept.
    """
    t = strip_ws(col)
    text = F.lower(t) if ignore_case else t
    return (F.when(col.isNull() | (t == ""), F.lit(""))
            .when(t.rlike(NUMBER_PATTERN), F.coalesce(canonical_decimal(t), text))
            .otherwise(text))


def with_cell_keys(df, sources, names, ignore_case: bool = True):
    """Add normalised key columns ``names`` for text columns ``sources``.

    The same key as :func:`normalize_cell`, computed in stages (trim, split
    into parts, place the point) so that each piece is evaluated once per
    cell instead of being re-derived inside every branch.
    """
    from callwise.core import q
    tmp = [f"_t{i}" for i in range(len(sources))]
    df = df.select("*", *[strip_ws(F.col(q(s))).alias(t) for s, t in zip(sources, tmp)])
    df = df.select("*", *[F.when(F.col(t).rlike(NUMBER_PATTERN), _decimal_parts(F.col(t))).alias(f"{t}p")
                          for t in tmp])
    keys = []
    for s, t, name in zip(sources, tmp, names):
        text = F.lower(F.col(t)) if ignore_case else F.col(t)
        keys.append(F.when(F.col(q(s)).isNull() | (F.col(t) == ""), F.lit(""))
                    .when(F.col(f"{t}p").isNotNull(), F.coalesce(_place_point(F.col(f"{t}p")), text))
                    .otherwise(text).alias(name))
    return df.select("*", *keys).drop(*tmp, *[f"{t}p" for t in tmp])


def with_row_key(df, source: str, name: str, ignore_case: bool = True, tolerance: str | None = None):
    """Add the array ``name`` of the :func:`normalize_cell` keys of the text array ``source``.

    With a ``tolerance``, numbers are snapped to its multiples.
    """
    df = df.withColumn("_texts", F.transform(source, strip_ws))
    df = df.withColumn("_parts", F.transform("_texts", lambda t: F.when(t.rlike(NUMBER_PATTERN), _decimal_parts(t))))

    def key(text: Column, parts: Column) -> Column:
        plain = F.coalesce(F.lower(text) if ignore_case else text, F.lit(""))
        number = let(_place_point(parts), lambda n: snap_to_tolerance(n, tolerance)) if tolerance else _place_point(parts)
        return F.when(parts.isNull(), plain).otherwise(F.coalesce(number, plain))

    return df.withColumn(name, F.zip_with("_texts", "_parts", key)).drop("_texts", "_parts")


def snap_to_tolerance(text: Column, tolerance: str) -> Column:
    """Nearest multiple of ``tolerance`` (halves away from zero), printed canonically.

    ``text`` must be a canonical decimal of any length. Only its last 18 whole digits
    are snapped, so 10^18 must be a multiple of the tolerance, and the tolerance has at
    most 17 decimals.
    """
    t, whole = Decimal(tolerance), Decimal(10 ** 18)
    with localcontext(prec=60):
        if t <= 0 or t.as_tuple().exponent < -17 or t > 10 ** 17 or whole % t:
            raise ValueError(f"10^18 is not a multiple of the tolerance {tolerance}")
    decimal = "decimal(36,18)"
    step, all_low = F.lit(t).cast(decimal), F.lit(whole)

    def nearest(low: Column) -> Column:
        return let(low % step, lambda rest: low - rest + F.when(2 * rest >= step, step).otherwise(F.lit(0).cast(decimal)))

    def one_more(high: Column) -> Column:
        """Trailing nines turn to zeros, and the digit before them goes up."""
        stem = F.concat(F.lit("0"), high)
        at = F.length(F.rtrim(stem, F.lit("9")))
        return F.concat(stem.substr(F.lit(1), at - 1), (stem.substr(at, F.lit(1)).cast("int") + 1).cast("string"), F.repeat(F.lit("0"), F.length(stem) - at))

    def snapped(number: Column) -> Column:
        size = F.ltrim(number, F.lit("-"))
        ip, fp = F.split_part(size, F.lit("."), F.lit(1)), F.split_part(size, F.lit("."), F.lit(2))
        high = F.when(F.length(ip) > 18, ip.substr(F.lit(1), F.length(ip) - 18)).otherwise(F.lit("0"))
        # Cutting digits off can't lift a value to a half or below one.
        low = F.concat(F.right(ip, F.lit(18)), F.lit("."), F.rpad(fp.substr(1, 18), 18, "0")).cast(decimal)
        joined = let(let(low, nearest), lambda near: F.concat(
            F.when(near >= all_low, one_more(high)).otherwise(high),
            F.lpad(F.when(near >= all_low, near - all_low).otherwise(near).cast(decimal).cast("string"), 37, "0")))
        return canonical_decimal(F.concat(F.when(number.startswith("-"), F.lit("-")).otherwise(F.lit("")), joined))

    # With an exponent left, a number is either a multiple already or next to nothing.
    return let(text, lambda x: F.when(x.contains("e-"), F.lit("0")).when(x.contains("e"), x).otherwise(snapped(x)))


def label_by_pattern(col: Column, rules: Sequence[tuple[str, str]], default: str = "Other") -> Column:
    """Label of the first regex, in rule order, found anywhere in the text."""
    out = None
    for pattern, label in rules:
        cond = col.rlike(pattern)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def initial_group(col: Column) -> Column:
    """First character of the lower-cased text."""
    return F.substring(F.lower(col), 1, 1)


def model_display(model_key: Column, prefix: str = "model_") -> Column:
    """``model_{n}_{owner}_{type}`` shown as ``'{n} {owner} ({type})'``, else the key."""
    rest = F.when(model_key.startswith(prefix), model_key.substr(len(prefix) + 1, 1 << 30))
    parts = F.split(rest, "_", 3)
    shown = F.format_string("%s %s (%s)", parts[0], parts[1], parts[2])
    return F.when(rest.isNotNull() & (F.size(parts) == 3), shown).otherwise(model_key)


def parse_experiment_key(key: Column) -> tuple[Column, Column, Column]:
    """``{name}__seed{n}`` split at the last ``__seed``: (name, seed, dropped feature)."""
    pattern = r"^(.*)__seed([0-9]+)$"
    ok = key.rlike(pattern)
    name = F.when(ok, F.regexp_extract(key, pattern, 1))
    seed = F.when(ok, F.regexp_extract(key, pattern, 2).try_cast("int"))
    dropped = F.when(name.startswith("drop_"), name.substr(6, 1 << 30))
    return name, seed, dropped


def experiment_key(name: Column, seed: Column) -> Column:
    return F.concat(name, F.lit("__seed"), seed.cast("string"))


def friendly_label(feature: Column, value: Column, labels: Mapping[tuple[str, str], str]) -> Column:
    """Readable label from a two-key lookup, falling back to ``'feature: value'``."""
    if labels:
        m = F.create_map(*[x for (f, v), lab in labels.items()
                           for x in (F.lit(f"{f}\u0000{v}"), F.lit(lab))])
        hit = F.try_element_at(m, F.concat(feature, F.lit("\u0000"), value))
    else:
        hit = F.lit(None).cast("string")
    return F.coalesce(hit, F.concat_ws(": ", feature, F.coalesce(value, F.lit("null"))))
