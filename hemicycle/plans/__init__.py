"""The dimensional model: staging, a star schema and five marts, as lazy DataFrames."""
