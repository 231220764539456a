"""Models trained on earlier fiscal years and applied to the latest year, which is always held out."""
