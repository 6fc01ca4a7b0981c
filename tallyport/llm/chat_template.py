"""The chat template: each turn is ``<turn>role<said>text</turn>`` followed by a newline.

A control tag inside a role or text is escaped with a backslash after its ``<``; a tag that already
has backslashes there gets one more. Nothing else changes, so code and markup are preserved, text
cannot inject a turn, and escaping is always reversible.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<turn>"
TEXT_START = "<said>"
TURN_END = "</turn>\n"
# A turn has three control tags, each of which a chat tokenizer encodes as a single token.
TEMPLATE_TOKENS = 3

_CONTROL_TAG_LOOKAHEAD = r"(?=\\*+(?:/?turn|said)>)"


def escape(text: Column) -> Column:
    """Escape the control tags in ``text``."""
    return F.regexp_replace(text, f"<{_CONTROL_TAG_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Restore the control tags in ``text``; the inverse of ``escape``."""
    return F.regexp_replace(text, rf"<\\{_CONTROL_TAG_LOOKAHEAD}", "<")


def turn_header(role: Column) -> Column:
    """Build the header that precedes a turn's text."""
    return F.concat(F.lit(TURN_START), escape(role), F.lit(TEXT_START))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, TEXT_START, 1), TURN_START, -1)
        text = F.substring_index(turn, TEXT_START, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Extract the text covered by ``spans``, unescaped and concatenated without a separator."""
    parts = F.transform(
        spans,
        lambda span: unescape(
            F.substring(formatted, span.start + 1, span.end - span.start)
        ),
    )
    return F.array_join(parts, "")
