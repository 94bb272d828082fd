"""Plain text of HTML pages, one line per block."""

from __future__ import annotations

import html
import re

# Elements that begin a new line.
BLOCKS = ("address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|"
          "header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|tfoot|th|thead|title|tr|ul")
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b[^<>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(rf"</?(?:{BLOCKS})\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!][^>]*>")


def html_to_text(page: str | None) -> str:
    """Visible text, entities decoded, white space collapsed and blank lines removed."""
    text = _HIDDEN.sub(" ", (page or "").replace("\n", " "))
    # Nothing after the last ">" can be a tag; looking for one there would take quadratic time.
    tags = text.rfind(">") + 1
    text = _TAG.sub("", _BREAK.sub("\n", text[:tags])) + text[tags:]
    lines = (" ".join(html.unescape(line).split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)
