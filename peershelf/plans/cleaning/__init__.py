"""Set expansion, outlier removal and cleaned daily sales."""
