"""Standard scaling and one-hot encoding, fitted on the training set and applied to any DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from staycast.functions.sql import constant_array, literal, quote, text_array
from staycast.functions.text import slug, slug_of
from staycast.operators.columns import aggregate, stack_columns, union_all, with_columns
from staycast.operators.ordering import add_running_totals
from staycast.runtime import run_concurrently


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder. Convert it to a JSON document with `dataclasses.asdict`; load it with `Encoder(**document)`.

    `means` and `scales` hold None for features with no training values. `categories` lists each feature's sorted
    training values; all but the first get an indicator. In both training and serving, an indicator is 1 exactly when
    the row's value matches its name: `<feature>_<value>`, or `<feature>_<slugified value>` with `slug_indicators`.

    Indicators are built from one index per feature, so plan size does not grow with the number of categories.
    """

    means: Mapping[str, float | None]
    scales: Mapping[str, float | None]
    categories: Mapping[str, Sequence[str]]
    slug_indicators: bool = False

    @property
    def input_names(self) -> list[str]:
        """The model inputs in order: the numeric features, then the indicators."""
        indicators = (
            f"{feature}_{suffix}"
            for feature in self.categories
            for suffix in self._suffixes(feature)
        )
        return [*self.means, *indicators]

    @property
    def input_array(self) -> str:
        """The SQL expression for the array of all inputs. Numeric nulls are preserved."""
        return self._vector(
            {feature: self._suffixes(feature) for feature in self.categories}
        )

    def to_array(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the `keep` columns and all encoded inputs as a `features` array."""
        return df.selectExpr(*keep, f"{self.input_array} AS features")

    def to_columns(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the `keep` columns and one named column per encoded input."""
        names = self.input_names
        element_exprs = (f"features[{index}]" for index in range(len(names)))
        return (
            self.to_array(df, keep)
            .selectExpr(*keep, *element_exprs)
            .toDF(*keep, *names)
        )

    def to_model_inputs(
        self, df: DataFrame, keep: Sequence[str], input_names: Sequence[str]
    ) -> DataFrame:
        """Select the `keep` columns and a `features` array aligned to `input_names`; unknown and null inputs are 0."""
        indicators = [name for name in input_names if name not in self.means]
        suffixes = {
            feature: [
                name.removeprefix(f"{feature}_")
                for name in indicators
                if name.startswith(f"{feature}_")
            ]
            for feature in self.categories
        }
        encoded_names = [
            *self.means,
            *(
                f"{feature}_{suffix}"
                for feature in suffixes
                for suffix in suffixes[feature]
            ),
        ]
        index_by_name = {name: index for index, name in enumerate(encoded_names)}
        indices_expr = constant_array(
            [index_by_name.get(name, -1) for name in input_names], "int"
        )
        # A generator prevents Spark from recomputing the vector for every input selected from it.
        vectors_df = df.selectExpr(
            *keep, f"explode(array({self._vector(suffixes)})) AS _computed"
        )
        features_expr = (
            f"transform({indices_expr}, slot -> coalesce(get(_computed, slot), 0D))"
        )
        return vectors_df.selectExpr(
            "* EXCEPT (_computed)", f"{features_expr} AS features"
        )

    def _suffixes(self, feature: str) -> list[str]:
        values = self.categories[feature][1:]
        return list(
            dict.fromkeys(map(slug_of, values) if self.slug_indicators else values)
        )

    def _vector(self, suffixes_by_feature: Mapping[str, Sequence[str]]) -> str:
        scaled_exprs = (
            f"(double({quote(name)}) - {literal(mean)}) / {literal(self.scales[name])}"
            for name, mean in self.means.items()
        )
        array_exprs = [f"CAST(array({', '.join(scaled_exprs)}) AS array<double>)"]
        for feature, suffixes in suffixes_by_feature.items():
            value = f"string({quote(feature)})"
            suffix = slug(value) if self.slug_indicators else value
            position = (
                f"int(array_position({constant_array(suffixes, 'string')}, {suffix}))"
            )
            # Each one-hot vector is a slice of a single zero-padded 1; the slice past the 1 is all zeros.
            padded = constant_array(
                [0] * len(suffixes) + [1] + [0] * len(suffixes), "double"
            )
            array_exprs.append(
                f"slice({padded}, {len(suffixes) + 2} - coalesce({position}, 0), {len(suffixes)})"
            )
        return f"concat({', '.join(array_exprs)})"


def fit_encoder(
    train_df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    slug_indicators: bool = False,
) -> Encoder:
    """Fit means, scales and categories on the training set."""
    statistics, categories = run_concurrently(
        lambda: (
            compute_scaler_statistics(train_df, numeric).collect() if numeric else []
        ),
        lambda: (
            _collect_sorted_categories(train_df, categorical) if categorical else {}
        ),
    )
    statistics.sort(key=lambda row: numeric.index(row.feature))
    return Encoder(
        means={row.feature: row.mean for row in statistics},
        scales={row.feature: row.scale for row in statistics},
        categories=categories,
        slug_indicators=slug_indicators,
    )


def compute_scaler_statistics(
    train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's non-null count `n`, `mean`, population standard deviation `std` and divisor `scale`.

    Constant features are detected by min = max, because floating-point error could produce a tiny nonzero deviation.
    """
    nonempty_df = union_all(
        [train_df, train_df.sparkSession.range(1, numPartitions=1).drop("id")]
    )
    unpivoted_df = stack_columns(
        nonempty_df, [], _cast_all(features, "DOUBLE"), "feature", "x"
    )
    statistics = aggregate(
        unpivoted_df,
        ["feature"],
        "count(x) AS n",
        "IF(min(x) = max(x), min(x), avg(x)) AS mean",
        "IF(min(x) = max(x), 0D, stddev_pop(x)) AS std",
    )
    return statistics.selectExpr("*", "IF(std = 0, 1D, std) AS scale")


def summarize_category_encoding(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each category's train and test row counts and whether it is `encoded`, `dropped` or `unseen`."""
    counts = aggregate(
        _unpivot_categories(df, features, keep=["split"]),
        ["feature", "category"],
        "count_if(split = 'train') AS n_train",
        "count_if(split = 'test') AS n_test",
    )
    reference_categories = aggregate(
        counts, ["feature"], "min(category) FILTER (WHERE n_train > 0) AS smallest"
    )
    flagged_df = with_columns(
        counts.join(broadcast(reference_categories), "feature"),
        {
            "feature_no": f"array_position({text_array(features)}, feature)",
            "encoded": "IF(n_train > 0 AND category > smallest, 1, 0)",
        },
    )
    return add_running_totals(
        flagged_df, [], ["feature_no", "category"], ["encoded"]
    ).selectExpr(
        "feature",
        "category",
        "n_train",
        "n_test",
        "CASE WHEN encoded = 1 THEN 'encoded' WHEN n_train = 0 THEN 'unseen' ELSE 'dropped' END AS treatment",
        "CASE WHEN encoded = 1 THEN concat(feature, '_', category) END AS indicator_name",
        "CASE WHEN encoded = 1 THEN CAST(encoded_before AS INT) END AS indicator_no",
    )


def collect_distinct_tokens(df: DataFrame, tokens_expr: str) -> list[str]:
    """Return the sorted distinct tokens in the array `tokens_expr`, as column names for `multi_hot_encode`.

    They are collected to the driver because they become a schema, which every plan over that table holds anyway.
    """
    tokens_df = df.selectExpr(f"explode({tokens_expr}) AS token").distinct()
    return sorted(row.token for row in tokens_df.collect())


def multi_hot_encode(
    df: DataFrame, tokens_expr: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Add one 0/1 column per vocabulary token, indicating whether the array `tokens_expr` contains it."""
    indicator_exprs = {
        token: f"IF(array_contains(_tokens, {literal(token)}), 1, 0)"
        for token in vocabulary
    }
    return with_columns(
        df.selectExpr("*", f"{tokens_expr} AS _tokens"), indicator_exprs
    ).drop("_tokens")


def _cast_all(names: Sequence[str], sql_type: str) -> dict[str, str]:
    return {name: f"CAST({quote(name)} AS {sql_type})" for name in names}


def _unpivot_categories(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    unpivoted_df = stack_columns(
        df, keep, _cast_all(features, "STRING"), "feature", "category"
    )
    return unpivoted_df.filter("category IS NOT NULL")


def _collect_sorted_categories(
    train_df: DataFrame, features: Sequence[str]
) -> dict[str, list[str]]:
    """Collect each feature's sorted distinct categories, which are used to name the encoded columns."""
    category_rows = _unpivot_categories(train_df, features).distinct().collect()
    return {
        name: sorted(row.category for row in category_rows if row.feature == name)
        for name in features
    }
