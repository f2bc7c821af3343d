"""Feature engineering, class balancing, boosted trees and 2D embeddings of transactions."""
