"""Order-line marts with gross merchandise value (GMV), and the list of stuck parcels."""
