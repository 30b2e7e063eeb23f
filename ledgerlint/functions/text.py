"""Character classes and text expressions for hidden-character hygiene."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, spelled out so the class does not
# depend on regex-engine settings: tab, LF, VT, FF, CR, space, NEL, NBSP,
# Ogham space, U+2000-U+200A, line and paragraph separators, narrow NBSP,
# medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
# No-break spaces: NBSP, figure space, narrow NBSP.
NO_BREAK = "\u00a0\u2007\u202f"
# Zero-width characters: ZWSP, ZWNJ, ZWJ and the byte-order mark.
ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"
# Line-control characters shown as markers: tab, LF, CR.
CONTROL = "\t\n\r"


def char_class(chars: str, exclude: str = "") -> str:
    """A Java regex character class of ``chars`` minus ``exclude``."""
    return "[" + "".join(f"\\x{{{ord(c):X}}}" for c in chars if c not in exclude) + "]"


def strip(c: Column) -> Column:
    """``c`` without any Unicode white space at its ends (``trim`` takes spaces only)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


WS = char_class(WHITE_SPACE)


def has_edge_whitespace(c: Column) -> Column:
    return c.rlike(f"^{WS}|{WS}\\z")


def has_inner_whitespace(c: Column) -> Column:
    """Whitespace other than U+0020 anywhere in the text."""
    return c.rlike(char_class(WHITE_SPACE, exclude=" "))


def has_any(c: Column, chars: str) -> Column:
    return c.rlike(char_class(chars))


def is_dirty(c: Column) -> Column:
    """Edge whitespace, non-space whitespace, no-break or zero-width characters."""
    return (c.isNotNull() &
            (has_edge_whitespace(c) | has_inner_whitespace(c) | has_any(c, NO_BREAK + ZERO_WIDTH)))


def clean_text(c: Column) -> Column:
    """Tab, LF, CR and no-break spaces to spaces; zero-width and '"' removed;
    runs of spaces collapsed; edges trimmed; empty text to NULL. Idempotent."""
    spaced = F.translate(c, CONTROL + NO_BREAK + ZERO_WIDTH + '"', " " * len(CONTROL + NO_BREAK))
    collapsed = F.regexp_replace(spaced, " {2,}", " ")
    return F.nullif(F.trim(collapsed), F.lit(""))


def mark_controls(c: Column) -> Column:
    """Tab, LF and CR shown as visible markers."""
    return F.replace(F.replace(F.replace(c, F.lit("\t"), F.lit("⟦TAB⟧")),
                               F.lit("\n"), F.lit("⟦LF⟧")), F.lit("\r"), F.lit("⟦CR⟧"))


def mark_hidden(c: Column) -> Column:
    """Controls to spaces, then no-break and zero-width characters and the
    leading and trailing whitespace runs shown as markers."""
    s = F.translate(c, CONTROL, " " * len(CONTROL))
    s = F.regexp_replace(s, char_class(NO_BREAK), "⟦NBSP⟧")
    s = F.regexp_replace(s, char_class(ZERO_WIDTH), "⟦ZW⟧")
    s = F.regexp_replace(s, f"^{WS}+", "⟦TRIM⟧")
    return F.regexp_replace(s, f"{WS}+\\z", "⟦TRIM⟧")
