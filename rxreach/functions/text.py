"""Text normalisation as native Spark expressions (no Python workers).

Raw claim files spell the same specialty or drug many ways: mixed case,
padding with tabs, no-break or em spaces, punctuation. Two rules bring them
to one form:

* ``strip_unicode`` removes Unicode white space at both ends. Spark's
  ``trim`` only removes ASCII spaces, so tabs and no-break spaces would stay.
* ``title_case`` upper-cases the first letter of every maximal run of
  letters and lower-cases the rest, keeping every other character as it is.
  This is word-wise title case (``ob/gyn`` -> ``Ob/Gyn``,
  ``o'connor-type`` -> ``O'Connor-Type``), unlike Spark's ``initcap``, which
  only splits on spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property: ASCII controls TAB..CR, space, NEL,
# no-break space, ogham space, en quad..hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space.
UNICODE_SPACES = "".join(
    chr(code)
    for code in [*range(0x0009, 0x000E), 0x0020, 0x0085, 0x00A0, 0x1680]
    + [*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# A run of letters or a run of anything else; every character falls in one.
LETTER_RUN_PATTERN = r"(\p{L}+|\P{L}+)"

# Inserted before every letter that follows a non-letter, so that ``initcap``
# (which starts words only after a space) starts a word at each letter run.
_RUN_MARK = "\u0001 "


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_SPACES))


def title_case(col: Column | str) -> Column:
    """First letter of each run of letters upper-cased, the rest lower-cased.

    The common path marks every letter run's start with a space, applies the
    native ``initcap`` and removes the marks again. Text that already holds
    the mark character takes the exact run-by-run path instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    marked = F.regexp_replace(c, r"(\P{L})(?=\p{L})", "$1" + _RUN_MARK)
    fast = F.replace(F.initcap(marked), F.lit(_RUN_MARK), F.lit(""))
    return F.when(F.contains(c, F.lit(_RUN_MARK[0])), title_case_by_runs(c)).otherwise(fast)


def title_case_by_runs(col: Column | str) -> Column:
    """Title case computed run by run over the letter / non-letter runs."""
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(LETTER_RUN_PATTERN), 1)

    def fix(run: Column) -> Column:
        return F.when(
            run.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run)

    return F.array_join(F.transform(runs, fix), "")
