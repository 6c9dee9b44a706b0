"""Order cleansing: individual transformations, validation rules and the pipeline that chains them."""
