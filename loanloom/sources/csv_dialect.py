"""The CSV dialect for feeds and bronze: a header row, comma delimiters, and double quotes escaped by doubling.

Spark's defaults would escape with backslashes and trim values on write, which corrupts names. With ``enforceSchema``
off, a file whose header differs from the expected columns raises an error instead of being read by position.
"""

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}

# Bronze must round-trip any string, including line breaks. Multiline files are not splittable, so they are kept small.
# Only values with a comma, a quote or a line break are quoted; quoting all would increase file size by a third.
BRONZE_CSV_OPTIONS = {
    **CSV_OPTIONS,
    # The default is NUL, which the reader then drops from values that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "maxRecordsPerFile": "1000000",
}
