"""MLlib models trained on comments, mentions and prices."""
