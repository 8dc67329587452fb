"""Title expressions.

A page title is stored exactly as the dump gives it (underscores for spaces,
case-sensitive, any Unicode).  Subject and series jobs compare titles through
a looser key so that ``World_Cup``, ``world_cup`` and ``Category:World_Cup``
style variants can be found with one search term.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.functions import calendar as cal

# Characters deleted from a title before lower-casing it.
TITLE_KEY_DROPPED = ":_"


def title_key(title: Column | str) -> Column:
    """Delete every ':' and '_' from the title, then lower-case it.

    Accents, other punctuation and the Unicode form are left alone, so a
    decomposed twin of an accented title keeps its own key.
    """
    col = F.col(title) if isinstance(title, str) else title
    return F.lower(F.translate(col, TITLE_KEY_DROPPED, ""))


def normalize_text(value: str) -> str:
    """The same normalisation for a search argument given on the driver."""
    return "".join(ch for ch in value if ch not in TITLE_KEY_DROPPED).lower()


def row_key(domain: Column | str, title: Column | str, hour_ts: Column | str,
            category: Column | str | None = None) -> Column:
    """Text key 'domain title yyyyMMddHH[ category]' of a store row.

    Space separates the parts because no dump field contains a space.  A null
    title (or category) is left out together with its separator.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in (domain, title)]
    hour = F.col(hour_ts) if isinstance(hour_ts, str) else hour_ts
    parts.append(F.concat(cal.compact_date(hour), cal.hour_text(hour)))
    if category is not None:
        parts.append(F.col(category) if isinstance(category, str) else category)
    return F.concat_ws(" ", *parts)
