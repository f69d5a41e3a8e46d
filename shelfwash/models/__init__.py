"""Models trained on the ratings, each fitted with joins and aggregations over the full dataset."""
