"""Strict JSON parsing of string columns. Malformed or truncated input yields null, never an error."""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _is_valid_json(text: str) -> str:
    """Return a predicate that checks whether `text` is exactly one JSON value.

    Spark ignores trailing content and keeps any fields parsed before an invalid token. To detect
    both, wrap the text in an array followed by a sentinel that the text cannot contain, and check
    that the sentinel is parsed as the second element.
    """
    sentinel = f"string(xxhash64({text}))"
    parsed = f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return f"get({parsed}, 1) = {sentinel}"


def _parse_json(text: str, schema: str, prefix: str) -> str:
    # Spark would parse a single object as a one-element array. Trimming is slow, so try it second.
    has_prefix = rf"startswith({text}, '{prefix}') OR startswith(btrim({text}, ' \t\r\n'), '{prefix}')"
    valid_json = f"CASE WHEN ({has_prefix}) AND {_is_valid_json(text)} THEN {text} END"
    return f"from_json({valid_json}, '{schema}', {_STRICT_JSON_OPTIONS})"


def string_struct_type(*names: str) -> str:
    """Build a struct type of string fields, so quoted and unquoted numbers parse the same way."""
    return f"struct<{', '.join(f'{name}: string' for name in names)}>"


def json_object(text: str, struct_type: str) -> str:
    """Parse the JSON object in `text`, extracting all fields of `struct_type` at once."""
    return _parse_json(text, struct_type, "{")


def json_elements(text: str) -> str:
    """Parse the JSON array in `text`, returning each element as a string."""
    return _parse_json(text, "array<string>", "[")


def json_objects(text: str, struct_type: str) -> str:
    """Parse the JSON array in `text` into structs, with null for non-object elements.

    A single non-object element makes Spark reject the entire array. Only in that case does this
    fall back to parsing each element separately.
    """
    parsed_array = _parse_json(text, f"array<{struct_type}>", "[")
    fallback = (
        f"transform({json_elements(text)}, item -> {json_object('item', struct_type)})"
    )
    return f"coalesce({parsed_array}, {fallback})"
