"""Fixed vocabularies and output schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 review tags of the manifest, in their documented order.
USER_TAGS = (
    "mislabel_confirmed",
    "mislabel_uncertain",
    "outlier_valid",
    "outlier_invalid",
    "duplicate_exact",
    "duplicate_near",
    "low_quality_blur",
    "low_quality_corrupt",
    "ambiguous_class",
    "train_test_leak",
    "keep",
    "remove",
    "relabel",
)

# Review actions a manifest row may carry.
ACTIONS = ("keep", "remove", "relabel")

# Leak detection methods, in order of preference when a pair is found twice.
METHOD_EXACT = "md5_exact"
METHOD_PHASH = "phash"
METHOD_FEATURES = "resnet50_features"
METHOD_ORDER = (METHOD_EXACT, METHOD_PHASH, METHOD_FEATURES)

# Leak types.
EXACT_DUPLICATE = "exact_duplicate"
NEAR_DUPLICATE = "near_duplicate"
SEMANTIC_DUPLICATE = "semantic_duplicate"

LEAK_COLUMNS = ("train_image", "test_image", "method", "similarity", "leak_type", "hamming_distance")

LEAK_SCHEMA = T.StructType(
    [
        T.StructField("train_image", T.StringType()),
        T.StructField("test_image", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
        T.StructField("leak_type", T.StringType()),
        T.StructField("hamming_distance", T.IntegerType()),
    ]
)

# Cluster verdicts: (leak_type, action).
SAME_LABEL = ("same_label", "REMOVE_VAL")
DIFFERENT_LABELS = ("different_labels", "REVIEW_MANUAL")
MULTI_LABEL_NO_LEAK = ("multi_label_no_leak", "REVIEW_LABELS")
