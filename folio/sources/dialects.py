"""CSV dialects shared by the writers and readers of the catalogue."""

from __future__ import annotations

# Bronze CSV: UTF-8, semicolon separated, header line, fields quoted only when
# they hold a separator, quote or line break, quotes doubled, values never
# trimmed.  A null is written as an empty unquoted field and an empty string
# as "".  On read, U+0000 stands in for the null token so that only unquoted
# empty fields become null while "" stays an empty string.
BRONZE_CSV_WRITE = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
BRONZE_CSV_READ = {
    **BRONZE_CSV_WRITE,
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "nullValue": "\u0000",
    "emptyValue": "",
}
