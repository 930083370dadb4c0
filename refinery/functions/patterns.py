"""Regular expressions and word lists of the song-sheet corpus rules.

Patterns are Java regular expressions, evaluated by Spark's built-in
``regexp_replace`` / ``rlike`` / ``regexp_extract_all``. ``(?U)`` makes ``\\b``,
``\\s`` and ``\\w`` Unicode-aware; ``(?isud)`` is ignore case (Unicode),
dot matches newline, and ``$`` only before a final LF.
"""

from __future__ import annotations

# An email address and the rest of its sentence (the words before it stay).
EMAIL_SPAN = r"(?U)[\n^.!?]*\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b[^.!?]*[.!?\n]"

# A chord token: root A-G, then optionally #/b, m, maj7, sus2/sus4, 7; case-sensitive.
CHORD = r"(?U)\b[A-G](#|b)?m?(maj7)?(sus2|sus4)?7?\b"

# Root of a chord token: its letter and a directly following # or b.
CHORD_ROOT = r"^[A-G][#b]?"

# A line's first word if it marks an intro; letter classes, as only ASCII letters may vary in case.
INTRO_MARKER = r"(?U)^\s*(?:\[[Ii][Nn][Tt][Rr][Oo]\]|[Ii][Nn][Tt][Rr][Oo]:?)(?!\S)"

# The start of a word that isn't a chord as a whole.
OTHER_WORD = r"(?U)(?<!\S)(?![A-G](?:#|b)?m?(?:maj7)?(?:sus2|sus4)?7?(?!\S))\S"

# Shape of a valid sheet: a line break with a character on each side.
HAS_INNER_LINE_BREAK = r"(?s).\n."

# A lyric word: a maximal run of these letters, after lower-casing.
WORD = r"[a-záéíóúüñ]+"

# Spanish stop words dropped from word counts.
STOP_WORDS = [
    "a", "con", "de", "el", "en", "la", "las", "los", "me", "mi",
    "para", "por", "que", "si", "su", "te", "tu", "un", "una", "y",
]

_F = "(?isud)"

# The sixteen rewrite rules, in order: four normalise the intro marker, twelve
# delete boilerplate. Each replaces every leftmost non-overlapping match.
REWRITE_RULES = [
    (_F + r"^intro[^ ]*", "INTRO:"),
    (_F + r"^\[intro\][^ ]*", "INTRO:"),
    (_F + r"^.*intro[:\n]", "INTRO:"),
    (_F + r"^.*introducci[oó]n[:\n]", "INTRO:"),
    (_F + r"^nota:.*\n", ""),
    (_F + r"^www\..*\n", ""),
    (_F + r"^[ \n]hola*\n", ""),
    (_F + r"^.*\n[-_]*\n", ""),
    (_F + r"^.*\n[-_]*\n[-_]*\n", ""),
    (_F + r"saludos.*$", ""),
    (_F + r"nota.*$", ""),
    (_F + r"letra.*", ""),
    (_F + r"\**.*\*", ""),
    (_F + r"\n *[0-9]\)", ""),
    (_F + r"\n.*CEJILLA[^\n]", ""),
    (_F + r"estrofa", ""),
]
