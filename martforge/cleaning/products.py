"""Clean products: translate categories, impute sizes and add metadata flags.

Sizes are imputed with the median because a few outliers would skew the mean. Missing description
counts are filled with 0 because they indicate that there is no description.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martforge.cleaning.screen import CleaningSpec, TableRules
from martforge.functions.numbers import nan_to_null
from martforge.functions.text import normalize_label
from martforge.operators.dedup import first_per_key
from martforge.operators.lookup import lookup
from martforge.operators.ordering import exact_quantiles
from martforge.operators.rules import filled, in_range, unique
from martforge.operators.skew import HotKeys
from martforge.runtime import spill
from martforge.sources.schemas import PRODUCT_COUNTS, PRODUCT_SIZES, SOURCE_ROW

CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"
UNKNOWN = "unknown"

SCREEN = CleaningSpec(key=("product_id",))
RULES = TableRules(
    guaranteed=[
        *filled("product_id", CATEGORY, ENGLISH_CATEGORY, *PRODUCT_COUNTS),
        unique("product_id"),
        *in_range("> 0", *PRODUCT_SIZES),
    ],
    expected=[*filled(*PRODUCT_SIZES), *in_range(">= 0", *PRODUCT_COUNTS)],
)


def clean_products(
    staged: DataFrame, categories: DataFrame, invalid: Observation | None = None
) -> DataFrame:
    """Clean products, keeping the first staged row per ``product_id``.

    If given, ``invalid`` records, per size column, how many products have a non-positive value to impute.
    """
    categorized = categorize_products(staged, categories)
    if invalid is not None:
        invalid_counts = (
            F.count_if(F.col(name) <= 0).alias(name) for name in PRODUCT_SIZES
        )
        categorized = categorized.observe(invalid, *invalid_counts)
    counts = {
        name: F.coalesce(nan_to_null(name), F.lit(0.0)) for name in PRODUCT_COUNTS
    }
    sizes = {name: nan_to_null(name) for name in PRODUCT_SIZES}
    products = categorized.withColumns(
        {
            **counts,
            **{name: F.when(size > 0, size) for name, size in sizes.items()},
            "had_missing_physical_dimension": F.greatest(
                *(size.isNull() for size in sizes.values())
            ),
            "has_product_metadata": F.greatest(*counts.values()) > 0,
        }
    )
    return _impute_sizes(spill(products)).select(
        "product_id",
        CATEGORY,
        *PRODUCT_COUNTS,
        *PRODUCT_SIZES,
        "is_product_category_missing",
        ENGLISH_CATEGORY,
        "had_missing_physical_dimension",
        "has_product_metadata",
    )


def categorize_products(staged: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per product with both category names populated, for reports that do not need sizes."""
    translations = first_per_key(
        categories.withColumn(CATEGORY, normalize_label(CATEGORY)),
        [CATEGORY],
        SOURCE_ROW,
    )
    translated = lookup(
        _standardize_category(SCREEN.apply(staged)),
        translations.select(CATEGORY, ENGLISH_CATEGORY),
        CATEGORY,
        spread_by=SCREEN.key,
        hot=HotKeys(_standardize_category(staged)),
    )
    return translated.fillna(UNKNOWN, ENGLISH_CATEGORY)


def _standardize_category(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {
            CATEGORY: F.coalesce(normalize_label(CATEGORY), F.lit(UNKNOWN)),
            "is_product_category_missing": F.col(CATEGORY).isNull(),
        }
    )


def _impute_sizes(products: DataFrame) -> DataFrame:
    """Fill null sizes with the category's exact median, falling back to the overall median."""
    unpivoted = products.unpivot(CATEGORY, list(PRODUCT_SIZES), "size", "value").where(
        "value IS NOT NULL"
    )
    # Categories are non-null at this point, so a null category identifies the overall grouping set.
    value_counts = unpivoted.groupingSets(
        [(CATEGORY, "size", "value"), ("size", "value")], CATEGORY, "size", "value"
    )
    medians = spill(
        exact_quantiles(
            value_counts.agg(F.count("*").alias("rows")),
            [CATEGORY, "size"],
            {"median": 0.5},
        )
        .groupBy(CATEGORY)
        .agg(
            *(
                F.expr(f"max(median) FILTER (WHERE size = '{name}') AS median_{name}")
                for name in PRODUCT_SIZES
            )
        )
    )
    overall_medians = next(
        iter(medians.where(F.col(CATEGORY).isNull()).collect()), None
    )
    return lookup(products, medians, CATEGORY, spread_by=SCREEN.key).withColumns(
        {
            name: F.coalesce(
                name,
                f"median_{name}",
                F.lit(overall_medians[f"median_{name}"] if overall_medians else None),
            )
            for name in PRODUCT_SIZES
        }
    )
