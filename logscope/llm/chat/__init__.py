"""Render conversations as training texts that can be parsed losslessly back into turns."""
