"""Text column expressions. All are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.

``clean_text`` prepares titles and bodies for embedding:

1. null becomes ``''`` (and text that is not valid UTF-8 is treated as missing);
2. every markup tag ``<...>`` (no ``>`` inside) becomes a space;
3. every ``http://`` or ``https://`` URL, up to the next white space, becomes a space;
4. the text is lower-cased with the Unicode default mapping;
5. every run of characters that are not Unicode letters or digits becomes one space;
6. leading and trailing spaces are removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelforge.settings import LABEL_PREFIX

# Every Unicode White_Space character, spelled out so the class means the same in every regex engine.
WHITE_SPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
TAG_PATTERN = r"<[^>]*>"
URL_PATTERN = r"https?://[^" + WHITE_SPACE_CLASS + r"]*"
NON_ALNUM_RUN = r"[^\p{L}\p{N}]+"
WORD_PATTERN = r"[^" + WHITE_SPACE_CLASS + r"]+"
# ASCII white space, hyphens and parentheses: removed from a dataset name to form its path slug.
SLUG_DROP_PATTERN = r"[\t\n\x{0B}\f\r \-()]"
# Characters a tokeniser treats as separators besides the space: ASCII punctuation except the
# apostrophe, plus tab and newline.
TOKEN_SEPARATORS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(c) -> Column:
    """Stored text as a string; text that fails UTF-8 validation becomes null."""
    return F.try_validate_utf8(col_of(c).cast("string"))


def clean_text(c) -> Column:
    """Normalised text for embedding; never null (see the module docstring for the rules)."""
    text = F.coalesce(decode_text(c), F.lit(""))
    text = F.regexp_replace(text, TAG_PATTERN, " ")
    text = F.regexp_replace(text, URL_PATTERN, " ")
    text = F.lower(text)
    text = F.regexp_replace(text, NON_ALNUM_RUN, " ")
    return F.trim(text)


def word_count(c) -> Column:
    """Number of maximal runs of non-white-space characters; empty text gives 0, null stays null."""
    return F.regexp_count(col_of(c), F.lit(WORD_PATTERN)).cast("bigint")


def slug(c) -> Column:
    """Dataset name with ASCII white space, hyphens and parentheses removed; case kept."""
    return F.regexp_replace(col_of(c), SLUG_DROP_PATTERN, "")


def label(name) -> Column:
    """The label ``__label__<name>``; the name is kept unchanged."""
    return F.concat(F.lit(LABEL_PREFIX), name if isinstance(name, Column) else F.lit(name))


def fill_text(c, value: str = "_na_") -> Column:
    """Text with nulls replaced by ``value``."""
    return F.coalesce(col_of(c), F.lit(value))


def tokens(c, missing: str = "_na_") -> Column:
    """Lower-cased tokens: separators become spaces, the text is split on spaces, empty pieces dropped.

    A null text counts as ``missing``.
    """
    text = F.lower(fill_text(c, missing))
    text = F.translate(text, TOKEN_SEPARATORS, " " * len(TOKEN_SEPARATORS))
    return F.filter(F.split(text, " "), lambda t: t != F.lit(""))
