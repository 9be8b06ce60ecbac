"""String expressions: white-space handling, recoding, name and e-mail parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind: ASCII controls plus every Unicode separator.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\p{Z}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space of any kind (tabs and Unicode spaces too) from both ends."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def strip_to_null(c) -> Column:
    """Strip white space; text that ends up empty becomes NULL."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def normalized_label(c) -> Column:
    """Stripped and upper-cased label (NULL stays NULL)."""
    return F.upper(strip_ws(c))


def is_status(c, value: str) -> Column:
    """Status equal to ``value`` after stripping, ignoring case."""
    return F.lower(strip_ws(c)) == value.lower()


def full_name(first, last) -> Column:
    """First and last name joined by one space; NULL if either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def email_user(c) -> Column:
    """Text before the first '@'; NULL without one."""
    e = _col(c)
    return F.when(F.instr(e, "@") > 0, F.substring_index(e, "@", 1))


def email_domain(c) -> Column:
    """Text after the first '@'; NULL without one."""
    e = _col(c)
    pos = F.instr(e, "@")
    return F.when(pos > 0, F.substr(e, pos + 1))


def title_case_names(c) -> Column:
    """Title-case each word, then turn dots and underscores into spaces."""
    return F.translate(F.initcap(_col(c)), "._", "  ")


def fill_template(template: str, values: dict[str, Column], missing: str = "n/a") -> Column:
    """Fill ``{name}`` slots of ``template``; a NULL value is written as ``missing``."""
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(F.coalesce(values[rest[start + 1:end]].cast("string"), F.lit(missing)))
        rest = rest[end + 1:]
    return F.concat(*parts) if parts else F.lit("")


def printed_number(text: Column, to: str) -> Column:
    """A number as pages print it: thousands commas, either minus sign, a final ``%``.
    Other text is NULL, and so is a fraction where ``to`` is a whole type."""
    plain = F.regexp_replace(F.regexp_replace(text, "\u2212", "-"), r"[,%\s]", "")
    is_number = text.rlike(r"^[-\u2212]?(\d[\d,]*\.?\d*|\.\d+)\s*%?$")
    return F.when(is_number, plain.try_cast(to))
