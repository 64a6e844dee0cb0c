"""Strict JSON parsing.

`from_json` accepts trailing text, partially parses truncated documents and coerces numbers to strings. Run
metadata determines which model is served, so these helpers return null for malformed JSON or a mistyped field.
"""

# Maps each declared type to a regex matching the variant types it accepts.
_VARIANT_TYPES = {
    "double": "^(BIGINT|DOUBLE|DECIMAL.*)$",
    "bigint": "^BIGINT$",
    "int": "^BIGINT$",
    "array<string>": "^ARRAY<(STRING|VOID)>$",
}
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_object(text: str) -> str:
    """Return the text, for use with `member`, if it is exactly one valid JSON object; otherwise null.

    A sentinel is appended to detect trailing content. It is the text's own hash, so the text cannot contain it.
    """
    with_sentinel = f"""concat('[', {text}, ', {{"', sha1({text}), '": 0}}]')"""
    parsed = f"array(from_json({with_sentinel}, 'array<map<string, string>>', {_STRICT_JSON_OPTIONS}))"
    is_single_object = (
        f"array_size(objects) = 2 AND map_keys(get(objects, 1)) = array(sha1({text}))"
    )
    return f"transform({parsed}, objects -> IF({is_single_object} AND objects[0] IS NOT NULL, {text}, NULL))[0]"


def member(document: str, path: str, data_type: str) -> str:
    """Extract the field at the dotted `path` from a validated JSON object; null unless it matches `data_type`.

    For duplicate keys at any depth, the last value is used.
    """
    schema = "variant"
    for name in reversed(path.split(".")):
        schema = f"struct<{name}: {schema}>"
    value = f"from_json({document}, '{schema}', {_STRICT_JSON_OPTIONS}).{path}"
    return f"IF(schema_of_variant({value}) RLIKE '{_VARIANT_TYPES[data_type]}', try_cast({value} AS {data_type}), NULL)"
