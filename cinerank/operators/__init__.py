"""Table operators of the recommender, each a function of DataFrames."""
