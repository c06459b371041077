"""Machine learning on event data: bots, merges, volume, segmentation, recommendations and lockstep starring."""
