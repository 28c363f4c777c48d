"""Text expressions: the word tokenizer, case folding and line formatting.

A word is a maximal run of Unicode letters (category L), Unicode numbers
(category N: digits of any script, superscripts, fractions), underscore and
the ASCII apostrophe U+0027.  Everything else separates words: white space,
CR, U+FEFF, punctuation, hyphens, the curly apostrophe, combining marks,
symbols and emoji.  Java's ``\\w`` is ASCII-only and ``(?U)\\w`` differs from
Python's in both directions, so the classes are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters, numbers, underscore and the ASCII apostrophe, in Java regex syntax.
WORD_PATTERN = r"[\p{L}\p{N}_']+"

# Characters with the Unicode White_Space property (U+FEFF is not one).
_WHITE_SPACE = r"\p{IsWhite_Space}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of the words of ``line`` in order; null for a null line.

    Case is kept.  Group index 0 is passed explicitly: the default of 1
    refers to a group the pattern does not have.
    """
    return F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)


def fold_case(word: Column | str) -> Column:
    """Full Unicode lower-case mapping without locale rules.

    Applied to tokens, never to whole lines: folding first would split
    'İz', whose lower case carries a combining dot.  Final sigma is chosen
    by context, 'ẞ' maps to 'ß', and nothing else is normalised.

    ``lower`` on a plain string follows the JVM's default locale for
    non-ASCII text (a Turkish locale maps 'I' to dotless 'ı'), so the value
    is lower-cased under the root-locale ``UNICODE`` collation and turned
    back into a plain, binary-compared string.
    """
    return F.collate(F.lower(F.collate(_col(word), "UNICODE")), "UTF8_BINARY")


def format_count(word: Column | str, n: Column | str) -> Column:
    """The text line ``<word>: <n>``, with ``n`` in plain decimal.

    Words are copied as they are, so ``%`` or braces in a word stay literal.
    """
    return F.concat(_col(word), F.lit(": "), _col(n).cast("string"))


def strip_final_cr(line: Column | str) -> Column:
    """Remove one CR at the very end of a line (a CRLF ending); inner CRs stay."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def strip_leading_bom(line: Column | str) -> Column:
    """Remove one U+FEFF at the start of a line."""
    return F.regexp_replace(_col(line), r"^\uFEFF", "")


def trim_white_space(text: Column | str) -> Column:
    """Trim characters with the Unicode White_Space property at both ends.

    Spark's ``trim`` removes only U+0020, which leaves tabs and no-break
    spaces behind.
    """
    return F.regexp_replace(
        _col(text), rf"^{_WHITE_SPACE}+|{_WHITE_SPACE}+$", ""
    )


def is_blank(line: Column | str) -> Column:
    """True when a non-null line is empty or only White_Space characters."""
    return F.regexp_like(_col(line), F.lit(rf"^{_WHITE_SPACE}*$"))
