"""DataFrame -> DataFrame operators: cleaning, roll-ups, ranking, scoring,
reports, segmentation, trends, win-back, exports, checks and sketches."""
