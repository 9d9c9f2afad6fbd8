"""Extract structured shipment data from trade document text.

A document has a header and zero or more line items, each starting with an invoice reference.
Unparseable numeric values are distinguished from missing ones so that they never pass validation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.documents.fields import get_field_values, with_fields

# Title patterns for each document type. The earliest match in the text determines the type,
# because a letter of credit also mentions the bill of lading it requires.
DOCUMENT_TITLE_PATTERNS = {
    "bill_of_lading": r"bill\s+of\s+lading|sea\s*waybill",
    "letter_of_credit": r"letter\s+of\s+credit|documentary\s+credit",
}


@dataclass(frozen=True)
class ExtractionVocabulary:
    """Lower-case labels for each field, and the accepted weight and currency units."""

    labels: Mapping[str, Sequence[str]]
    tons_per_unit: Mapping[str, float]
    dollar_signs: Sequence[str]
    decimal_commas: bool = False

    def widened(
        self,
        labels: Mapping[str, Sequence[str]],
        units: Mapping[str, float],
        signs: Sequence[str],
    ) -> ExtractionVocabulary:
        """Return a copy with extra labels, units and dollar signs, and decimal commas enabled."""
        merged_labels = {
            field_name: (*base_labels, *labels[field_name])
            for field_name, base_labels in self.labels.items()
        }
        return ExtractionVocabulary(
            merged_labels,
            {**self.tons_per_unit, **units},
            (*self.dollar_signs, *signs),
            True,
        )


# Vocabulary for the document template that the buyer asks its vendors to use.
IN_HOUSE_VOCABULARY = ExtractionVocabulary(
    labels={
        "invoice": ["invoice"],
        "vendor": ["vendor"],
        "country": ["loading in"],
        "date": ["issued"],
        "goods": ["goods"],
        "weight": ["net weight", "quantity"],
        "amount": ["amount"],
    },
    tons_per_unit={
        "mt": 1.0,
        "tons": 1.0,
        "kg": 1e-3,
        "lb": 453.59237e-6,
        "ozt": 31.1034768e-6,
    },
    dollar_signs=["usd", "$"],
)

# Adds the labels and units used by carriers and banks. Numbered labels are SWIFT field tags.
EXTENDED_VOCABULARY = IN_HOUSE_VOCABULARY.widened(
    labels={
        "invoice": [
            "invoice no",
            "invoice no.",
            "invoice number",
            "transaction id",
            ":21",
        ],
        "vendor": ["vendor id", "seller id", ":59"],
        "country": ["country of origin", "origin"],
        "date": [
            "shipped on board",
            "date of issue",
            "date of shipment",
            "date",
            ":31c",
        ],
        "goods": ["description of goods", "commodity", "cargo", ":45a"],
        "weight": ["weight"],
        "amount": ["credit amount", "declared value", "invoice value", ":32b"],
    },
    units={
        **dict.fromkeys(
            ["t", "ton", "tonne", "tonnes", "metric ton", "metric tons"], 1.0
        ),
        **dict.fromkeys(["short ton", "short tons"], 0.90718474),
        **dict.fromkeys(["kgs", "kilos", "kilograms"], 1e-3),
        **dict.fromkeys(["g", "grams"], 1e-6),
        **dict.fromkeys(["lbs", "pounds"], IN_HOUSE_VOCABULARY.tons_per_unit["lb"]),
        **dict.fromkeys(
            ["troy oz", "troy ounces"], IN_HOUSE_VOCABULARY.tons_per_unit["ozt"]
        ),
    },
    signs=["us$"],
)

_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_DECIMAL_POINT_PATTERN = r"\A-?(?:[0-9]{1,3}(?:[, ][0-9]{3})++|[0-9]+)(?:\.[0-9]+)?\z"
_DECIMAL_COMMA_PATTERN = r"\A-?(?:[0-9]{1,3}(?:[. ][0-9]{3})++|[0-9]+),[0-9]*\z"


def extract_facts(
    documents: DataFrame, vocabulary: ExtractionVocabulary = EXTENDED_VOCABULARY
) -> DataFrame:
    """Extract one row per ``document_id`` and 1-based ``item_no`` (0 if there are no items).

    Weights and amounts are each summed per item. If any value fails to parse, its sum is null
    and flagged as unreadable. All other fields use their first occurrence.
    """
    labels = vocabulary.labels
    fields = F.col("fields")
    item_starts = F.array_compact(
        F.transform(
            fields,
            lambda field, index: F.when(field["label"].isin(*labels["invoice"]), index),
        )
    )

    def slice_item_fields(start: Column, item_index: Column) -> Column:
        end = F.coalesce(F.get("openings", item_index + 1), F.size(fields))
        return F.slice(fields, start + 1, end - start)

    def get_first_value(fields_col: str, field_name: str) -> Column:
        return F.get(get_field_values(fields_col, labels[field_name]), 0)

    headers_df = with_fields(documents).select(
        "document_id",
        _detect_document_type().alias("document_type"),
        get_first_value("fields", "vendor").alias("vendor_id"),
        get_first_value("fields", "country").alias("country"),
        get_first_value("fields", "date").alias("date"),
        "fields",
        F.explode_outer(F.array(item_starts)).alias("openings"),
    )
    items_df = headers_df.select(
        "*",
        F.posexplode_outer(F.transform("openings", slice_item_fields)).alias(
            "at", "item"
        ),
    )
    usd_factors = dict.fromkeys(vocabulary.dollar_signs, 1.0)
    parsed_df = items_df.withColumns(
        {
            name: _parse_quantities(
                get_field_values("item", labels[name]),
                unit_factors,
                vocabulary.decimal_commas,
            )
            for name, unit_factors in (
                ("weight", vocabulary.tons_per_unit),
                ("amount", usd_factors),
            )
        }
    )
    return parsed_df.select(
        "document_id",
        F.coalesce(F.col("at") + 1, F.lit(0)).alias("item_no"),
        get_first_value("item", "invoice").alias("transaction_id"),
        "vendor_id",
        get_first_value("item", "goods").alias("commodity"),
        _sum("weight").alias("volume_mt"),
        _sum("amount").alias("amount_usd"),
        _has_parse_failure("weight").alias("volume_unreadable"),
        _has_parse_failure("amount").alias("amount_unreadable"),
        "document_type",
        "country",
        _parse_date(F.col("date")).alias("stated_date"),
    ).distinct()


def _detect_document_type() -> Column:
    title = F.regexp_extract(
        "document_text", f"(?iU){'|'.join(DOCUMENT_TITLE_PATTERNS.values())}", 0
    )
    candidates = (
        F.when(title.rlike(f"(?iU){pattern}"), document_type)
        for document_type, pattern in DOCUMENT_TITLE_PATTERNS.items()
    )
    return F.coalesce(*candidates)


def _parse_quantities(
    values: Column, unit_factors: Mapping[str, float], allow_decimal_commas: bool
) -> Column:
    """Convert each value to the base unit, or null unless it is just a number and a known unit."""
    unit_pattern = "|".join(re.escape(unit) for unit in unit_factors)
    quantity_pattern = rf"\A({unit_pattern})? ?(-?[0-9][0-9., ]*?) ?({unit_pattern})?\z"
    factor_map = F.create_map(
        *(F.lit(part) for pair in unit_factors.items() for part in pair)
    )

    def extract_groups(value: Column) -> Column:
        return F.array(
            *(
                F.regexp_extract(F.lower(value), quantity_pattern, group)
                for group in (1, 2, 3)
            )
        )

    def convert_quantity(groups: Column) -> Column:
        unit_prefix, digits, unit_suffix = (groups[n] for n in range(3))
        number = F.when(
            digits.rlike(_DECIMAL_POINT_PATTERN), F.translate(digits, ", ", "")
        )
        if allow_decimal_commas:
            number = number.when(
                digits.rlike(_DECIMAL_COMMA_PATTERN), F.translate(digits, ",. ", ".")
            )
        unit = F.when(unit_prefix == "", unit_suffix).when(
            unit_suffix == "", unit_prefix
        )
        return number.try_cast("double") * F.try_element_at(factor_map, unit)

    return F.transform(F.transform(values, extract_groups), convert_quantity)


def _sum(array_col: str) -> Column:
    total = F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.array_size(array_col) > 0, total)


def _has_parse_failure(array_col: str) -> Column:
    return F.coalesce(F.exists(array_col, lambda x: x.isNull()), F.lit(False))


def _parse_date(text: Column) -> Column:
    """Read ``2023-01-31``, ``31/01/2023``, ``31 Jan 2023``, ``January 31, 2023`` or ``230131``."""
    month_name = F.lower(F.regexp_extract(text, "[A-Za-z]{3}", 0))
    month_no = F.array_position(F.lit(_MONTHS), month_name).cast("string")
    iso_replacements = {
        r"^(\d{4}-\d\d-\d\d)$": F.lit("$1"),
        r"^(\d\d?)[./](\d\d?)[./](\d{4})$": F.lit("$3-$2-$1"),
        r"^(\d\d?)[ -][A-Za-z]{3,9}[ -](\d{4})$": F.concat(
            F.lit("$2-"), month_no, F.lit("-$1")
        ),
        r"^[A-Za-z]{3,9} (\d\d?),? (\d{4})$": F.concat(
            F.lit("$2-"), month_no, F.lit("-$1")
        ),
        r"^(\d\d)(\d\d)(\d\d)$": F.lit("20$1-$2-$3"),
    }
    candidates = (
        F.when(text.rlike(pattern), F.regexp_replace(text, F.lit(pattern), replacement))
        for pattern, replacement in iso_replacements.items()
    )
    return F.coalesce(*candidates).try_cast("date")
