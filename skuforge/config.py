"""Column roles and settings of a catalogue load.

A catalogue export has one row per product variant. One column is the product key, twelve
columns are attributes whose cells may pack several values, and nine columns describe sizes.
All of that is configuration, so the operators work on any table with the same shape.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The product key column.
KEY = "product_quality_colour_number"

# The twelve attribute columns, in the order the load processes them.
ATTRIBUTES = (
    "product_type",
    "range",
    "certification",
    "industry_name",
    "product_type_attributes",
    "segments",
    "quality",
    "colour",
    "quality_number",
    "washing_symbol_name",
    "product_categories",
    "brand",
)

# The nine size-domain columns: for eu, uk and us in turn, the size and its two parts.
SIZE_COLUMNS = (
    "eu_size",
    "eu_size_part_1",
    "eu_size_part_2",
    "uk_size",
    "uk_size_part_1",
    "uk_size_part_2",
    "us_size",
    "us_size_part_1",
    "us_size_part_2",
)

# Size systems and the columns of each.
SIZE_SYSTEMS = (
    ("eu", ("eu_size", "eu_size_part_1", "eu_size_part_2")),
    ("uk", ("uk_size", "uk_size_part_1", "uk_size_part_2")),
    ("us", ("us_size", "us_size_part_1", "us_size_part_2")),
)

# Cell texts read as missing values: the default missing-value tokens of the common CSV readers.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Texts that linking treats as "no value", compared case-insensitively after stripping.
LINK_SKIP_TOKENS = ("", "nan", "none")

# Columns a delivered file must carry: the key, the attributes and the size columns.
REQUIRED_COLUMNS = (KEY,) + ATTRIBUTES + SIZE_COLUMNS

# Other catalogue columns carried through to the product table.
EXTRA_COLUMNS = ("price__eur_", "col_3d_view", "stock", "article_description")

# Every column of a catalogue-shaped record, in table order.
CATALOGUE_COLUMNS = REQUIRED_COLUMNS + EXTRA_COLUMNS

# Length of the text vectors attached to dictionary values.
EMBEDDING_DIM = 384

# Longest identifier a relational database accepts.
MAX_IDENTIFIER = 63


@dataclass(frozen=True)
class CatalogueConfig:
    """Roles of the columns and the settings of a catalogue load."""

    key: str = KEY
    attributes: tuple[str, ...] = ATTRIBUTES
    size_columns: tuple[str, ...] = SIZE_COLUMNS
    order_columns: tuple[str, ...] = ("delivery_id", "line_no")
    # Attributes whose dictionary values are also split on commas, and whose product cells are
    # normalised on commas instead of semicolons.
    comma_attributes: tuple[str, ...] = ("product_type_attributes",)
    null_tokens: tuple[str, ...] = NULL_TOKENS
    embedding_dim: int = EMBEDDING_DIM
    type_overrides: dict = field(default_factory=dict)

    @property
    def semicolon_attributes(self) -> tuple[str, ...]:
        return tuple(a for a in self.attributes if a not in self.comma_attributes)


DEFAULT_CONFIG = CatalogueConfig()
