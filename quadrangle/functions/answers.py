"""Strict parsing of questionnaire answers submitted as JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrangle.functions.text import empty_to_null, normalize_text

# JSON keys of the "verdict", "would come again", "suggestion" and "best thing" questions.
QUESTIONS = ("q1", "q2", "q3", "q4")
VERDICT_QUESTION = "q1"
SUGGESTION_QUESTION = "q3"

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_answers(text: Column | str) -> Column:
    """Parse answers into a struct for ``get_answer``; null unless the text is exactly one valid JSON object.

    ``from_json`` alone is too lenient in three ways:

    * It coerces numbers and nested values to strings, so every JSON string is first prefixed with a
      letter that no other JSON value starts with.
    * It ignores content after the first value, so the text is parsed as the first element of an array
      whose only other element must be the text's own digest, which the text cannot contain.
    * It continues after some parse errors, so the corrupt record column must be null.
    """
    tagged = F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_TAG}$1')
    digest = F.md5(text)
    wrapped = F.concat(
        F.lit('{"items":['), tagged, F.lit(',{"digest":"'), digest, F.lit('"}]}')
    )
    fields = ", ".join(f"{_STRING_TAG}{question}: string" for question in QUESTIONS)
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{fields}, digest: string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(document: Column) -> Column:
        items = document["items"]
        is_valid = (
            document["corrupt"].isNull()
            & (F.size(items) == 2)
            & (F.get(items, 1)["digest"] == digest)
        )
        return F.when(is_valid, F.get(items, 0))

    # Bind the document to a lambda variable so the JSON is parsed only once.
    return F.get(F.transform(F.array(parsed), unwrap_if_valid), 0)


def get_answer(parsed: Column, question: str) -> Column:
    """Return the normalized answer, or null if it is missing, blank or not a JSON string."""
    value = parsed[f"{_STRING_TAG}{question}"]
    untagged = F.substr(value, F.lit(len(_STRING_TAG) + 1))
    return F.when(
        value.startswith(_STRING_TAG), empty_to_null(normalize_text(untagged))
    )
