"""Linear or logistic regression with an additive effect per restaurant, user or courier.

One-hot encoding millions of IDs would put them all in every task's coefficient vector. Instead,
Spark ML fits the few numeric features, and per-ID effects are estimated by aggregating residuals.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.functions.sql import literal
from dishledger.learning.store import ModelFolder
from dishledger.operators.lookup import lookup

# A small L2 penalty keeps the fit solvable when features are constant or collinear.
RIDGE_PENALTY = 1e-3


def hour_features(ts: str) -> dict[str, str]:
    """Build expressions that one-hot encode the hour of the day."""
    return {f"hour_{hour}": f"IF(hour({ts}) = {hour}, 1, 0)" for hour in range(24)}


@dataclass(frozen=True)
class EffectsRegression:
    """Specification of a regression model with per-ID effects.

    Attributes:
        family: `binomial` predicts a probability, `gaussian` a mean.
        label: The SQL expression to predict.
        features: Numeric SQL expressions keyed by name. Nulls are imputed with the training mean.
        effects: ID columns mapped to prior weights, which shrink each ID's effect towards zero.
    """

    family: Literal["binomial", "gaussian"]
    label: str
    features: Mapping[str, str]
    effects: Mapping[str, float]

    def fit(self, train_df: DataFrame, model_folder: ModelFolder) -> None:
        """Fit and save the model. `train_df` is read several times, so it should be materialized."""
        parameters = self._fit_features(train_df)
        scored = train_df.selectExpr(
            *self.effects,
            f"double({self.label}) AS _label",
            self._linear_score(parameters),
        )
        for column, prior_weight in self.effects.items():
            # Take one Newton step per ID, which is exact for the Gaussian family.
            expected = self._expected("_score")
            weight = (
                f"{expected} * (1 - {expected})" if self.family == "binomial" else "1"
            )
            newton_step = F.expr(
                f"sum(_label - {expected}) / (sum({weight}) + {prior_weight}) AS _effect"
            )
            effects = model_folder.save_table(
                column,
                scored.filter(f"{column} IS NOT NULL").groupBy(column).agg(newton_step),
            )
            scored = _add_effect(scored, effects, column)
        model_folder.save_parameters(parameters)

    def predict(
        self, df: DataFrame, model_folder: ModelFolder, output_column: str
    ) -> DataFrame:
        """Add a saved model's predictions as `output_column`. IDs not seen in training have zero effect."""
        scored = df.selectExpr("*", self._linear_score(model_folder.parameters()))
        for column in self.effects:
            scored = _add_effect(scored, model_folder.table(column), column)
        return scored.selectExpr(
            "* EXCEPT (_score)", f"{self._expected('_score')} AS {output_column}"
        )

    def _fit_features(self, train_df: DataFrame) -> dict[str, Any]:
        mean_exprs = [
            f"coalesce(avg(double({expr})), 0)"
            for expr in (self.label, *self.features.values())
        ]
        label_varies, label_mean, *feature_means = train_df.selectExpr(
            f"min({self.label}) < max({self.label})", *mean_exprs
        ).first()
        fill_values = dict(zip(self.features, feature_means))
        if not label_varies:
            intercept = label_mean if self.family == "gaussian" else 0.0
            return {
                "intercept": intercept,
                "weights": dict.fromkeys(self.features, 0.0),
                "fallbacks": fill_values,
            }
        feature_array = F.expr(
            f"array({', '.join(self._filled(fill_values).values())})"
        )
        examples = train_df.select(
            F.expr(f"double({self.label}) AS label"),
            array_to_vector(feature_array).alias("features"),
        )
        model = GeneralizedLinearRegression(
            family=self.family, regParam=RIDGE_PENALTY
        ).fit(examples)
        weights = dict(zip(self.features, map(float, model.coefficients)))
        return {
            "intercept": model.intercept,
            "weights": weights,
            "fallbacks": fill_values,
        }

    def _filled(self, fill_values: Mapping[str, float]) -> dict[str, str]:
        return {
            name: f"coalesce(double({expr}), {literal(fill_values[name])})"
            for name, expr in self.features.items()
        }

    def _linear_score(self, parameters: Mapping[str, Any]) -> str:
        feature_exprs = self._filled(parameters["fallbacks"])
        terms = [
            f"{literal(weight)} * {feature_exprs[name]}"
            for name, weight in parameters["weights"].items()
        ]
        return f"{' + '.join([literal(parameters['intercept']), *terms])} AS _score"

    def _expected(self, score: str) -> str:
        return f"(1 / (1 + exp(-{score})))" if self.family == "binomial" else score


def _add_effect(scored: DataFrame, effects: DataFrame, column: str) -> DataFrame:
    joined = lookup(scored, effects, [column])
    return joined.selectExpr(
        "* EXCEPT (_score, _effect)", "_score + coalesce(_effect, 0) AS _score"
    )
