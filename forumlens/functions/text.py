"""Per-question text and timing properties, as built-in column expressions.

Definitions that must match the published analysis:

* tags are split at every literal ``|``; case, padding and empty tokens are kept;
* a title's words are the pieces of the title, trimmed of U+0020 spaces only, split at
  each single space, so a double space adds an empty piece;
* ``has_code`` is the exact, case-sensitive text ``<code>``;
* an image or link is ``<img`` or ``<a`` not followed by an ASCII letter, digit or
  underscore (so ``<abbr>`` is not a link; the boundary is ASCII on purpose, unlike
  Java's Unicode-aware ``\\b``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = r"\|"
IMG_OR_LINK = r"<(img|a)(?![A-Za-z0-9_])"
CODE_TAG = "<code>"


def tag_tokens(tags: Column) -> Column:
    """Tokens of a pipe-joined tag string, exactly as written; NULL for NULL tags."""
    return F.split(tags, TAG_SEPARATOR, -1)


def num_tags(tags: Column) -> Column:
    return F.array_size(tag_tokens(tags)).cast("long")


def title_words(title: Column) -> Column:
    return F.array_size(F.split(F.trim(title, F.lit(" ")), " ", -1)).cast("long")


def char_length(text: Column) -> Column:
    """Length in Unicode code points, markup included."""
    return F.char_length(text).cast("long")


def has_code(body: Column) -> Column:
    return body.contains(CODE_TAG)


def has_img_or_link(body: Column) -> Column:
    return body.rlike(IMG_OR_LINK)


def has_question_mark(title: Column) -> Column:
    return title.contains("?")


def year_of(ts: Column) -> Column:
    return F.year(ts).cast("long")


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("long")
