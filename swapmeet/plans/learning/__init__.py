"""Models trained on offers and their matches."""

from swapmeet.plans.learning.categories import cluster_gives
from swapmeet.plans.learning.load_forecast import forecast_offer_load
from swapmeet.plans.learning.match_chance import predict_offer_match
from swapmeet.plans.learning.recommendations import recommend_takes

__all__ = [
    "cluster_gives",
    "forecast_offer_load",
    "predict_offer_match",
    "recommend_takes",
]
