"""SQL expressions for parsing CSV records. They detect malformed quoting, which Spark's reader silently repairs."""

from __future__ import annotations

from dataclasses import dataclass

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_OPEN_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
# Matches a record in which every field is quoted and none contains an embedded quote.
_ALL_QUOTED_PATTERN = r'\A"[^"]*+(?:","[^"]*+)*+"\z'


@dataclass(frozen=True)
class Quoting:
    """CSV quoting rules: a field is either enclosed in double quotes, with embedded ones doubled, or matches ``plain``."""

    plain: str

    @property
    def _field(self) -> str:
        return f'(?:{_OPEN_FIELD_PATTERN}"|{self.plain})'

    def is_record(self, text: str) -> str:
        return rf"""(NOT contains({text}, '"') OR {text} RLIKE r'\A{self._field}(?:,{self._field})*+\z')"""

    def ends_inside_quotes(self, text: str) -> str:
        return rf"({text} RLIKE r'\A(?:{self._field},)*+{_OPEN_FIELD_PATTERN}\z')"

    def fields(self, record: str) -> str:
        """Build an expression for a record's unquoted values, using a simple split unless quoting is mixed or nested."""
        raw_fields_expr = (
            f"regexp_extract_all(concat({record}, ','), r'({self._field}),', 1)"
        )
        unquote_expr = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
        values_expr = f"""transform({raw_fields_expr}, field -> IF(startswith(field, '"'), {unquote_expr}, field))"""
        return f"""
            CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
                 WHEN {record} RLIKE r'{_ALL_QUOTED_PATTERN}' THEN split(substring({record}, 2, length({record}) - 2), '","')
                 ELSE {values_expr} END"""


STRICT = Quoting('[^",]*+')
# A quote inside an unquoted field is a literal character, as in 5'10".
TOLERANT = Quoting(r'(?!")[^,\r\n]*+')


def apparent_field_count(line: str) -> str:
    """Build an expression that counts a line's fields, treating unmatched quotes as literal characters."""
    return rf"""size(split(regexp_replace({line}, r'(?<![^,]){_OPEN_FIELD_PATTERN}"(?![^,])', ''), ','))"""
