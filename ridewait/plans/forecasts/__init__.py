"""Models trained on earlier rides and applied to later ones."""
