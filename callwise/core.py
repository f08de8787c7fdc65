"""Shared building blocks: name quoting, seeded hashing, label reading, money."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> str:
    """Backtick-quote a column name so dotted names such as ``emp.var.rate`` work."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    """Column by (possibly dotted) name."""
    return F.col(q(name))


def stable_hash(seed, key: Column | str) -> Column:
    """Seeded 32-bit hash of a key, independent of partitioning.

    The first 8 hex digits of ``md5(seed || ':' || key)`` read as an unsigned
    integer. Splits, folds, samples and synthetic rows all draw their randomness
    from it, so a rerun on any cluster layout gives the same rows.
    """
    key = c(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def stable_unit(seed, key: Column | str) -> Column:
    """A seeded draw in [0, 1] from :func:`stable_hash`."""
    return stable_hash(seed, key) / F.lit(float(0xFFFFFFFF))


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` removes only spaces)."""
    return F.regexp_replace(col, _WS, "")


def yes_no_flag(col: Column) -> Column:
    """Read a yes/no or 1/0 answer, ignoring case and surrounding white space.

    ``yes``/``1`` give 1, ``no``/``0`` give 0; anything else, null included,
    gives null (an unrecognised value).
    """
    v = F.lower(strip_ws(col))
    return F.when(v.isin("1", "yes"), F.lit(1)).when(v.isin("0", "no"), F.lit(0)).cast("int")


def yes_no_label(col: Column) -> Column:
    """Read a text outcome (``yes``/``no`` only), ignoring case and white space."""
    v = F.lower(strip_ws(col))
    return F.when(v == "yes", F.lit(1)).when(v == "no", F.lit(0)).cast("int")


@dataclass(frozen=True)
class Costs:
    """Campaign economics: what a call costs and what a conversion earns.

    Defaults: an agent's wage of 11 per hour for half-hour calls, and a
    conversion worth an average balance of 4960 x 75% term share x 1.2% margin.
    """

    wage: Decimal = Decimal("11")
    call_hours: Decimal = Decimal("0.5")
    balance: Decimal = Decimal("4960")
    term_share: Decimal = Decimal("0.75")
    margin: Decimal = Decimal("0.012")

    @property
    def call_cost(self) -> Decimal:
        return self.wage * self.call_hours

    @property
    def benefit(self) -> Decimal:
        return self.balance * self.term_share * self.margin


DEFAULT_COSTS = Costs()


def campaign_value(tp: Column, calls: Column, costs: Costs = DEFAULT_COSTS) -> Column:
    """``tp * benefit - calls * cost`` in exact decimal arithmetic, as a double."""
    benefit = F.lit(costs.benefit).cast("decimal(12,4)")
    cost = F.lit(costs.call_cost).cast("decimal(12,4)")
    return (tp.cast("decimal(20,0)") * benefit - calls.cast("decimal(20,0)") * cost).cast("double")


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den as a double, ``zero`` when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(zero))
