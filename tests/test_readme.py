import re
from pathlib import Path

from loadbay.tables import Table
from loadbay.warehouse.model import FACTS, PRODUCTS
from tests.support import to_multiset, day, rows

README = Path(__file__).parent.parent / "README.md"


def test_readme_example_onboards_source_and_applies_updates(source, warehouse):
    string_columns = dict.fromkeys(["sku", "title", "brand", "category"], "string")
    items = Table("kiosk_items", {"at": "timestamp_ntz", **string_columns})
    sales = Table(
        "kiosk_sales",
        {"sale": "bigint", "sku": "string", "price": "string", "at": "timestamp_ntz"},
    )
    code_blocks = re.findall(
        r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
    )
    (example,) = (
        block.replace("/data/in", source.path)
        for block in code_blocks
        if "kiosk" in block
    )

    source.deliver(items, [(day(1), "K-1", "Tea")])
    source.deliver(
        sales, [(1, "K-1", "2.50", day(1)), (2, "K-9", "1", day(1)), (3, "K-1", "free")]
    )
    exec(example, {"warehouse": warehouse})
    source.deliver(items, [(day(3), "K-1", "Green tea"), (day(2), "K-1", "Typo")])
    source.deliver(sales, [(2, "K-9", "3", day(2))])
    exec(example, {"warehouse": warehouse})
    facts_df = warehouse.read(FACTS).join(warehouse.read(PRODUCTS), "product_key")
    assert rows(facts_df, "order_id", "amount", "title") == to_multiset(
        (1, 2.5, "Green tea"), (2, 3, None)
    )
