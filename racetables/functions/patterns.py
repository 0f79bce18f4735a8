"""Regular-expression building blocks shared by the column rules.

Java regular expressions differ from Python's in a few places that matter for protocol
text: ``\\s`` misses the no-break space, ``\\w`` is ASCII-only and ``(?i)`` folds ASCII only.
These classes spell out the Unicode behaviour the rules need.
"""

# Unicode white space, the same set as Python's str.isspace().
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# Russian letters: А-я plus Ё and ё.
RU = r"А-яЁё"

# Line breaks that split a block into lines, as str.splitlines() does.
LINE_BREAK = r"\r\n|[\n\r\x0b\x0c\x1c-\x1e\x85\u2028\u2029]"
