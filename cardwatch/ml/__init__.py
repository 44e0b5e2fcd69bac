"""Tree models of the scoring cascade: MLlib gradient-boosted trees and random forest, extra trees on Spark."""
