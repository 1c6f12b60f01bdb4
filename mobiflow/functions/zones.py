"""Zone keys.

A municipality is identified by a five-character key: the state code padded to two
digits followed by the municipality code padded to three (state 9, municipality 2
gives ``09002``). Leading zeros are significant, so keys are always strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _code_text(code: Column, width: int | None) -> Column:
    """Decimal text of a code stored as an integer or as a digit string.

    Codes are normalised through an integer so that ``"09"``, ``9`` and ``9.0`` agree.
    A code longer than ``width`` is kept whole rather than truncated.
    """
    text = code.try_cast("int").cast("string")
    if width is None:
        return text
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def municipality_key(ent: Column | str = "cve_ent", mun: Column | str = "cve_mun",
                     pad_state: bool = True) -> Column:
    """Five-character municipality key, NULL when either code is NULL.

    ``pad_state=False`` gives the unpadded variant (state 9, municipality 2 gives
    ``9002``), which older endpoint networks used.
    """
    ent_c = F.col(ent) if isinstance(ent, str) else ent
    mun_c = F.col(mun) if isinstance(mun, str) else mun
    # concat, unlike concat_ws, is NULL as soon as one part is NULL.
    return F.concat(_code_text(ent_c, 2 if pad_state else None), _code_text(mun_c, 3))


def strip_blank(text: Column) -> Column:
    """NULL for a NULL, empty or all-white-space string; the value unchanged otherwise."""
    return F.when(F.length(F.regexp_replace(text, r"\s", "")) > 0, text)
