"""Models trained on the feeds and scored on held-out days or rows."""

from rankdrift.models.categories import category_classifier
from rankdrift.models.clusters import coin_return_clusters
from rankdrift.models.forecast import tvl_forecast
from rankdrift.models.risers import rank_riser_prediction
from rankdrift.models.valuation import valuation_model

__all__ = [
    "category_classifier",
    "coin_return_clusters",
    "rank_riser_prediction",
    "tvl_forecast",
    "valuation_model",
]
