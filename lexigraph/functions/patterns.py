"""Regular expressions and literal markers shared by the operators.

All patterns are Java regular expressions, evaluated by Spark's built-in
``rlike``, ``regexp_extract_all``, ``regexp_count`` and ``regexp_replace``.
They are passed as literals so Catalyst compiles each one once per task.
"""


# One word after scrubbing and lower-casing.
WORD = r"[a-z0-9]+"

# A double-quoted span: a quote, the nearest following quote, and all between.
QUOTE = r'"[^"]*"'

# Four ASCII digits, found left to right without overlap.
YEAR = r"[0-9]{4}"

# Month names as the date patterns spell them: no Jun, Jul or Sep.
MONTH = r"(Jan|Feb|Mar|Apr|May|June|July|Aug|Sept|Oct|Nov|Dec)([a-z]+)?"

# A month, one or two day digits and a non-digit, then an optional year.
DATE = MONTH + r" ([0-9]{1,2}[^0-9])( [0-9]{4})?"

# A month and a day range written with a literal question mark.
DATE_RANGE = MONTH + r" [0-9]{2}\?[0-9]{2}"

# Markers of pages that are not articles, matched in lower-cased text.
REDIRECT_MARKER = "#redirect"
STUB_MARKER = "-stub}}"
DISAMBIGUATION_MARKERS = ("{{disambig}}", "{{disambiguation}}")

# A plain birth-year category; \s is Java's ASCII white space.
PERSON = r"\[\[Category:[0-9]+[ \t\n\x0B\f\r]+[Bb]irths\]\]"

# A wiki link span with no colon, and the target at the start of a span.
LINK_SPAN = r"\[\[[^:]+?\]\]"
LINK_TARGET = r"\[\[([^|#,\]]+)"

# A target with all that follows it in its span, up to the next target.
LINK_PART = r"\[\[[^|#,\]]+[^\[]*+(?:\[(?!\[[^|#,\]])[^\[]*+)*+"

# A search token: ASCII letters, digits and underscores.
SEARCH_WORD = r"[A-Za-z0-9_]+"

# Leading or trailing characters U+0000 to U+0020, as Java's String.trim drops.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A finite decimal number: sign, digits, optional fraction and exponent.
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Java's ASCII white space, for query terms and weights.
SPACE_RUN = r"[ \t\n\x0B\f\r]+"

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
