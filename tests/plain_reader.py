"""Pure-Python reference parser for explore documents, sharing no code or mappings with the library."""

import json
import re

FIELD_ARRAY_KEYS = ("dimensions", "measures", "filters", "parameters")


class InvalidValueError(Exception):
    pass


def _parse_text(value):
    if not isinstance(value, str):
        raise InvalidValueError
    return value


def _parse_optional_text(value):
    return None if value is None else _parse_text(value)


def _parse_text_or_blank(value):
    return _parse_text(value) if value else ""


def _parse_bool(value):
    normalized = value.lower() if isinstance(value, str) else value
    if normalized in (1, "1", "true", "t", "yes", "y", "on"):
        return True
    if normalized in (0, "0", "false", "f", "no", "n", "off"):
        return False
    raise InvalidValueError


def _parse_count(value):
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.0+)?", value.strip()):
        value = int(value.partition(".")[0])
    if not isinstance(value, int | float) or not -(2**63) <= value < 2**63 or value % 1:
        raise InvalidValueError
    return int(value)


def _parse_text_list(value):
    if not isinstance(value, list):
        raise InvalidValueError
    return [_parse_text(element) for element in value]


# JSON key -> (output column, parser, default if the key is missing).
DOCUMENT_RULES = {
    "project_name": ("project_name", _parse_text, ""),
    "name": ("explore_name", _parse_text, ""),
    "label": ("explore_label", _parse_text, ""),
    "description": ("explore_description", _parse_optional_text, None),
    "group_label": ("explore_group_label", _parse_optional_text, None),
    "hidden": ("explore_hidden", _parse_bool, False),
    "connection_name": ("explore_connection", _parse_text, ""),
    "view_name": ("explore_view_name", _parse_text, ""),
}

FIELD_RULES = {
    "name": ("field_name", _parse_text, ""),
    "category": ("category", _parse_text, ""),
    "type": ("field_type", _parse_text, ""),
    "is_numeric": ("is_numeric", _parse_bool, False),
    "is_timeframe": ("is_timeframe", _parse_bool, False),
    "is_fiscal": ("is_fiscal", _parse_bool, False),
    "is_filter": ("is_filter", _parse_bool, False),
    "dynamic": ("dynamic", _parse_bool, False),
    "label": ("label", _parse_text, ""),
    "label_short": ("label_short", _parse_text, ""),
    "description": ("description", _parse_text, ""),
    "view": ("view_name", _parse_text, ""),
    "view_label": ("view_label", _parse_text, ""),
    "original_view": ("original_view", _parse_text, ""),
    "field_group_label": ("group_label", _parse_text_or_blank, ""),
    "hidden": ("hidden", _parse_bool, False),
    "sql": ("sql", _parse_optional_text, None),
    "source_file": ("source_file", _parse_text, ""),
    "source_file_path": ("source_file_path", _parse_text, ""),
    "dimension_group": ("dimension_group", _parse_optional_text, None),
    "scope": ("scope", _parse_text, ""),
    "primary_key": ("primary_key", _parse_bool, False),
    "value_format": ("value_format", _parse_optional_text, None),
    "value_format_name": ("value_format_name", _parse_optional_text, None),
    "sortable": ("sortable", _parse_bool, True),
    "can_filter": ("can_filter", _parse_bool, True),
    "suggest_dimension": ("suggest_dimension", _parse_text, ""),
    "suggest_explore": ("suggest_explore", _parse_text, ""),
    "tags": ("tags", _parse_text_list, []),
    "times_used": ("times_used", _parse_count, 0),
}


def parse_payload(payload):
    """The payload as a dictionary, or None if it is not one JSON object."""
    try:
        value = json.loads(payload)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def find_violations(document):
    """Return (path, field name, invalid value) for each violation in a parsed document."""
    return _read_document(document)[1]


def records(document, model_name):
    """Flatten a parsed document into field records, or return None if it is missing or invalid."""
    if document is None:
        return None
    rows, violations = _read_document(document)
    return None if violations else [row | {"model_name": model_name} for row in rows]


def drop_keys(document, should_drop):
    """Return a copy of the document without keys where `should_drop(api_path, value)` is true."""

    def prune(value, prefix):
        if not isinstance(value, dict):
            return value
        return {
            key: item
            for key, item in value.items()
            if not should_drop(prefix + key, item)
        }

    document = prune(document, "")
    if document and isinstance(document.get("fields"), dict):
        fields = document["fields"] = prune(document["fields"], "fields.")
        for array_key in FIELD_ARRAY_KEYS:
            if isinstance(fields.get(array_key), list):
                fields[array_key] = [
                    prune(item, f"fields.{array_key}[].") for item in fields[array_key]
                ]
    return document


def listed_documents(listing, responses):
    """Yield (model name, latest parsed response) for each listed explore, including duplicates."""
    sorted_responses = sorted(
        responses, key=lambda row: (row["fetched_at"], row["fetch_id"])
    )
    latest_payloads = {
        (row["model_name"], row["explore_name"]): row["payload"]
        for row in sorted_responses
    }
    for model in listing:
        for entry in model["explores"] or ():
            explore_key = (model["model_name"] or "", (entry or {}).get("name") or "")
            yield explore_key[0], parse_payload(latest_payloads.get(explore_key))


def _read_document(document):
    violations, rows = [], []

    def apply_rules(source, rules, prefix="", field_name=None):
        row = {}
        for key, (column, parser, default) in rules.items():
            try:
                row[column] = parser(source[key]) if key in source else default
            except InvalidValueError:
                violations.append(
                    (
                        prefix + key,
                        field_name if isinstance(field_name, str) else None,
                        source[key],
                    )
                )
        return row

    fields = document.get("fields") or {}
    if not isinstance(fields, dict):
        return [], [("fields", None, fields)]
    for array_key in FIELD_ARRAY_KEYS:
        items = fields.get(array_key, [])
        if not isinstance(items, list):
            violations.append((f"fields.{array_key}", None, items))
            continue
        for index, item in enumerate(items):
            path = f"fields.{array_key}[{index}]"
            if isinstance(item, dict):
                rows.append(
                    apply_rules(item, FIELD_RULES, f"{path}.", item.get("name"))
                )
            else:
                violations.append((path, None, item))
    explore_values = apply_rules(document, DOCUMENT_RULES) if rows else {}
    return [explore_values | row for row in rows], violations
