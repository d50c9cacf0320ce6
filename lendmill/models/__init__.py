"""Credit model training and scoring with MLlib."""
