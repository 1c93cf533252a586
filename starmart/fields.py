"""Product fields shared by the export files and the edit feed."""

TEXT_FIELDS = (
    "code",
    "product_name",
    "product_name_fr",
    "brands",
    "categories_tags",
    "countries_tags",
    "nutriscore_grade",
    "nova_group",
    "ecoscore_grade",
)
LAST_MODIFIED_COLUMN = "last_modified_t"
NUTRIENTS = (
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "sugars_100g",
    "salt_100g",
    "proteins_100g",
    "fiber_100g",
    "sodium_100g",
)
PRODUCT_FIELDS = (*TEXT_FIELDS, LAST_MODIFIED_COLUMN, *NUTRIENTS)
GRADES = ("nutriscore_grade", "ecoscore_grade", "nova_group")

# Accepted source headers for each field: the preferred name first, then any fallback.
HEADER_ALIASES = {field: (field,) for field in PRODUCT_FIELDS} | {
    "countries_tags": ("countries_tags", "countries"),
    "saturated_fat_100g": ("saturated-fat_100g",),
}

# Maximum plausible amount per 100 g: kJ for energy, grams otherwise.
PLAUSIBLE_MAXIMUM = dict.fromkeys(NUTRIENTS, 100.0) | {
    "energy_100g": 4000.0,
    "salt_100g": 25.0,
}

# Nutrients monitored for outliers and recipe changes.
RECIPE_NUTRIENTS = ("sugars_100g", "salt_100g", "fat_100g")

# Nutrients used as features when computing distances between products.
PROFILE_NUTRIENTS = ("fat_100g", "sugars_100g", "proteins_100g", "salt_100g")
