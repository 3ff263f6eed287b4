"""What the queries return, stated once more in plain DuckDB SQL, so that tests can compare the two.

Each file in ``sql/`` is named for its result, and reads input tables or other results by name.
A first line such as ``-- with review_feed in place of raw_reviews`` makes all the results that a
file builds on read another source.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")
_SUBSTITUTION_PATTERN = re.compile(r"^-- with (\w+) in place of (\w+)$", re.MULTILINE)


def names() -> list[str]:
    """The results that have SQL."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_FOLDER.iterdir())


def build_statement(name: str) -> str:
    """The SQL of a result, ready to run over views of the input tables."""
    return complete(_read_sql_file(name))


def complete(sql: str) -> str:
    """Put the results that the SQL builds on in front of it, as common table expressions."""
    substitutes = {old: new for new, old in _SUBSTITUTION_PATTERN.findall(sql)}
    known, definitions = set(names()), {}

    def define(source: re.Match) -> str:
        name = substitutes.get(source[0], source[0])
        if name in known and name not in definitions:
            text = _read_sql_file(name)
            stands_alone = name != source[0] or _SUBSTITUTION_PATTERN.search(text)
            definitions[name] = (
                complete(text)
                if stands_alone
                else _TABLE_REFERENCE_PATTERN.sub(define, text)
            )
        return name

    body = _TABLE_REFERENCE_PATTERN.sub(define, sql)
    if not definitions:
        return body
    expressions = ",\n".join(
        f"{name} AS (\n{text})" for name, text in definitions.items()
    )
    return f"WITH {expressions}\nSELECT * FROM (\n{body})"


def _read_sql_file(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
