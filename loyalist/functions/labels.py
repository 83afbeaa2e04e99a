"""Column expressions for free-text labels: standardisation, yes/no flags, lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a label.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A label split into alternating runs of letters and of other characters.
_RUNS = r"\p{L}+|\P{L}+"
# A label of ASCII characters only.
_ASCII = r"^[\x00-\x7F]*$"
# In ASCII text, a letter in the wrong case for title case: lower case at the
# start of a run of letters, or upper case inside one.
_MISCASED = r"(?:^|[^A-Za-z])[a-z]|[A-Za-z][A-Z]"
# An ASCII label in title case without white space or control characters at its ends.
_STANDARD = r"\A(?![\x00-\x20])(?:[A-Z][a-z]*+(?![A-Z])|[\x20-@\[-`{-~](?![a-z]))*+(?<!\x20)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove Unicode white space (tabs and newlines included) from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def title_case(c: str | Column) -> Column:
    """Write every run of letters with an upper-case first letter and the rest lower.

    Unlike ``initcap``, a run starts after any non-letter, so ``2-day shipping``
    becomes ``2-Day Shipping`` and ``o'neil`` becomes ``O'Neil``.  An ASCII
    label already in that form is returned as it is, in generated code; only
    the others are split into runs.
    """
    x = _col(c)
    runs = F.regexp_extract_all(x, F.lit(_RUNS), 0)
    # initcap looks for word breaks, which takes many times as long as changing the case of ASCII letters
    titled = F.transform(runs, lambda r: (
        F.when(r.rlike(r"^[A-Za-z]+$"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .when(r.rlike(r"^\p{L}"), F.initcap(r)).otherwise(r)))
    already = x.rlike(_ASCII) & ~x.rlike(_MISCASED)
    return F.when(x.isNull(), F.lit(None)).when(already, x).otherwise(F.array_join(titled, ""))


def standardize_label(c: str | Column) -> Column:
    """Strip white space and title-case; null stays null.

    Most labels of a large table are in standard form already: one match tells
    that, and only the others are stripped and split.
    """
    x = _col(c)
    return F.when(x.rlike(_STANDARD), x).otherwise(title_case(strip_space(x)))


def yes_no_flag(c: str | Column) -> Column:
    """1 where the label is exactly ``Yes``, otherwise 0 (null included)."""
    return F.when(_col(c) == "Yes", F.lit(1)).otherwise(F.lit(0)).cast("int")


def lookup(c: str | Column, mapping: dict, value_type: str | None = None) -> Column:
    """Map a label through a literal dictionary; an unknown or null label gives null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    out = F.try_element_at(F.create_map(*pairs), _col(c))
    return out.cast(value_type) if value_type else out


def merge_synonyms(c: str | Column, mapping: dict) -> Column:
    """Replace listed labels by their synonym; other labels are unchanged."""
    return F.coalesce(lookup(c, mapping), _col(c))


def classify(rules: list[tuple[Column, object]], default=None) -> Column:
    """Label each row by the first matching rule, else ``default``."""
    expr = None
    for cond, label in rules:
        value = label if isinstance(label, Column) else F.lit(label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default_value = default if isinstance(default, Column) else F.lit(default)
    return default_value if expr is None else expr.otherwise(default_value)


def label_position(c: str | Column, labels: list[str]) -> Column:
    """1-based position of a label in a list; unlisted and null values give 0."""
    arr = F.array(*[F.lit(x) for x in labels])
    return F.coalesce(F.array_position(arr, _col(c)), F.lit(0)).cast("int")
