"""Text expressions for news articles: ids, punctuation stripping, tokens, page text."""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters kept before tokenizing: Unicode letters, numbers, underscore and
# whitespace (the same classes as Python's \w and \s); everything else is deleted.
NON_WORD_PATTERN = r"[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]"
# Tokens are separated by U+0020 only; newlines and tabs stay inside a token.
TOKEN_SEPARATOR = " "


def article_id(source: Column, link: Column) -> Column:
    """``source`` followed by the link text after its last '-' up to the next '.'.

    A link without '-' yields its scheme and first host label (``https://news``),
    so such links share an id.
    """
    tail = F.substring_index(F.substring_index(link, "-", -1), ".", 1)
    return F.concat(source, tail)


def strip_punctuation(text: Column) -> Column:
    """Delete every character that is not a letter, number, underscore or whitespace."""
    return F.regexp_replace(text, NON_WORD_PATTERN, "")


def tokens(text: Column) -> Column:
    """Split cleaned text on single spaces."""
    return F.split(strip_punctuation(text), TOKEN_SEPARATOR, -1)


def feed_source(feed_url: Column) -> Column:
    """First label of a feed URL's host, e.g. ``news`` for ``https://news.example/rss``."""
    host = F.regexp_extract(feed_url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1)
    return F.substring_index(host, ".", 1)


class _ParagraphText(HTMLParser):
    """Collects the text of every <p> element in document order.

    Script and style text is never content. An unclosed <p> ends at the next
    <p> or at the end of its parent element, as HTML does.
    """

    _RAW = {"script", "style"}

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.stack: list[str] = []
        self.raw_depth = 0

    def _in_paragraph(self) -> bool:
        return "p" in self.stack

    def handle_starttag(self, tag, attrs):
        if tag in self._RAW:
            self.raw_depth += 1
            return
        if tag in ("br", "img", "hr", "meta", "link", "input", "wbr", "source"):
            return
        if tag == "p" and "p" in self.stack:
            while self.stack:
                if self.stack.pop() == "p":
                    break
        self.stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        return

    def handle_endtag(self, tag):
        if tag in self._RAW:
            self.raw_depth = max(0, self.raw_depth - 1)
            return
        if tag not in self.stack:
            return
        while self.stack:
            if self.stack.pop() == tag:
                break

    def handle_data(self, data):
        if self.raw_depth == 0 and self._in_paragraph():
            self.parts.append(data)


def paragraph_text(page: str | None) -> str | None:
    """Text of every <p> of an HTML page, entities decoded, joined with no separator."""
    if page is None:
        return None
    parser = _ParagraphText()
    parser.feed(page)
    parser.close()
    return "".join(parser.parts)


# The page parser runs inside Python workers; ship this small module with the
# task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def paragraph_text_udf(pages: pd.Series) -> pd.Series:
    """Vectorised wrapper of :func:`paragraph_text` for a page column."""
    return pages.map(paragraph_text)
