"""Pure Python reference implementations of queries that are hard to express in SQL."""

import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from decimal import Decimal

INVALID = object()


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its source text."""

    text: str


_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
}


def parse_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            body or "",
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return INVALID


def is_order(document):
    return (
        isinstance(document, dict)
        and bool(_string(document.get("order")))
        and isinstance(document.get("lines"), list)
    )


def order_lines(messages, products):
    product_keys = {
        row["sku"]: row["product_key"]
        for row in products
        if row["source_system"] == "shop"
    }
    latest_orders = {}
    for message in sorted(
        messages, key=lambda row: (row["received_at"], row["message_id"])
    ):
        if is_order(document := parse_json(message["body"])):
            latest_orders[document["order"]] = message["message_id"], document
    lines = Counter()
    for order_ref, (message_id, document) in latest_orders.items():
        user = document.get("user")
        user_ref = _string(user.get("ref") if isinstance(user, dict) else user)
        for line_no, element in enumerate(document["lines"], 1):
            line = element if isinstance(element, dict) else {}
            sku = _string(line.get("sku"))
            quantity = _parse_value(line.get("qty"), "[0-9]{1,9}", int)
            price = _parse_value(
                line.get("price"), "[0-9]{1,12}([.][0-9]{1,2})?", Decimal
            )
            product_key = product_keys.get(sku, "-1")
            lines[
                order_ref,
                line_no,
                message_id,
                user_ref,
                sku,
                product_key,
                quantity,
                price,
            ] += 1
    return lines


def json_paths(messages):
    def walk(path, value):
        yield path, (
            "invalid" if value is INVALID else _JSON_TYPES.get(type(value), "null")
        )
        if isinstance(value, dict):
            for name, member in value.items():
                yield from walk(f"{path}.{name}", member)
        elif isinstance(value, list):
            for element in value:
                yield from walk(f"{path}[]", element)

    occurrences = defaultdict(dict)
    for message in messages:
        for path_and_type in walk("$", parse_json(message["body"])):
            occurrences[path_and_type][message["message_id"]] = message["received_at"]
    return Counter(
        (
            *path_and_type,
            len(timestamps),
            min(timestamps.values()),
            max(timestamps.values()),
        )
        for path_and_type, timestamps in occurrences.items()
    )


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def normalize_name(text):
    return (text or "").strip(" ").lower()


def closest_names(buyer_changes, customers):
    sorted_changes = sorted(
        buyer_changes, key=lambda row: (row["changed_at"], row["change_id"])
    )
    latest_buyers = {
        row["buyer_id"]: row for row in sorted_changes if row["buyer_id"] is not None
    }
    customers_by_city = defaultdict(list)
    for row in customers:
        if normalize_name(row["city"]) and len(normalize_name(row["name"])) >= 8:
            customers_by_city[normalize_name(row["city"])].append(
                (normalize_name(row["name"]), row["customer_key"])
            )
    matches = Counter()
    for buyer_id, buyer in latest_buyers.items():
        buyer_name = normalize_name(buyer["full_name"])
        candidates = sorted(
            (distance, customer_key)
            for customer_name, customer_key in customers_by_city[
                normalize_name(buyer["town"])
            ]
            if len(buyer_name) >= 8
            and (distance := edit_distance(buyer_name, customer_name)) <= 2
        )
        if candidates:
            distance, customer_key = candidates[0]
            matches[buyer_id, customer_key, distance, len(candidates)] += 1
    return matches


def _string(value):
    return value if isinstance(value, str) else None


def _parse_value(value, pattern, convert):
    text = value.text if isinstance(value, JsonNumber) else _string(value)
    return convert(text) if text is not None and re.fullmatch(pattern, text) else None
